"""Structured Streaming jobs that keep graph and corpus results current as records arrive."""
