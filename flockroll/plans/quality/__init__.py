"""Data quality audits and repairs for the stored tables."""
