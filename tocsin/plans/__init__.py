"""Batch jobs that load, merge into and maintain the warehouse."""
