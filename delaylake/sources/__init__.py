"""Sources: stored lake tables, landed payload files, bronze text lines."""
