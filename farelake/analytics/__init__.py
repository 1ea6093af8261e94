"""Data quality audits and analytics for yellow taxi rides."""
