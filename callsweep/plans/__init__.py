"""Resolve requests, policies and schedules into one retention cutoff per tenant."""
