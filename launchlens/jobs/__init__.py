"""Batch jobs that read from input paths and write tables. Each is safe to rerun after an interruption."""
