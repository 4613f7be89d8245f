"""Batch jobs that read and write the warehouse."""
