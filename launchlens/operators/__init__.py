"""Composable ``DataFrame -> DataFrame`` operators of the launch study."""
