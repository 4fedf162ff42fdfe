"""Readers and writers: the raw feeds, CSV exchange files and the summary document."""
