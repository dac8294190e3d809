"""Structured Streaming jobs: continuous loads, monitors and alerts."""
