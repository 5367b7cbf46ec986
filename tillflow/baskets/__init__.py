"""Market basket analysis."""
