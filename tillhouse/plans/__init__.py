"""Idempotent batch jobs that move data through the lake."""
