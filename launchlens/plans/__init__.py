"""The launch study: written intermediate tables and one function per result table."""
