"""Approximate summaries and model-based estimates for choosing retention periods."""
