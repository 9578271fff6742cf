"""Batch jobs that update stored tables or publish files. All are safe to rerun."""
