"""Spark jobs for data retention in multi-tenant phone systems."""
