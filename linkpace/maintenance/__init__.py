"""Idempotent batch jobs that build and update stored tables."""
