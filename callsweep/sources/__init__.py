"""Input sources: Parquet, text exports, a live database or a directory tree."""
