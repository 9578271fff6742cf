"""Structured Streaming jobs. Each keeps a table up to date and can be safely restarted at any point."""
