"""Idempotent batch jobs that run operators and persist their outputs."""
