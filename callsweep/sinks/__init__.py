"""Output sinks: published Parquet tables and scratch space on shared storage."""
