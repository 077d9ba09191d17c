"""Queries and batch jobs: each reads stored tables or folders and returns a lazy DataFrame."""
