"""Data quality audits, profiling and duplicate detection."""
