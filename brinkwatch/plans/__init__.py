"""Batch jobs that read from an input folder, apply operators and write to a warehouse."""
