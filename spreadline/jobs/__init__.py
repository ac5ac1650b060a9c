"""Batch jobs that read and write tables at the given paths. All are safe to rerun."""
