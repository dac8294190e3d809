"""Tocsin: load, reconcile, search, map and analyse records of violent incidents on Spark."""

__version__ = "0.1.0"
