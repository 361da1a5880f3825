"""Batch jobs that read and write directories. Each is safe to interrupt at any point and rerun."""
