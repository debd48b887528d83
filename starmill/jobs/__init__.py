"""Batch jobs that write to a warehouse. Each is safe to rerun or to restart after a failure."""
