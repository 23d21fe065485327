"""Audits for files and records that a purge misses, partially removes or handles incorrectly."""
