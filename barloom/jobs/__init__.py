"""Batch jobs that take directory paths as arguments and write their results there."""
