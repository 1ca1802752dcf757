"""Batch jobs that compose operators, validate their inputs and persist their results."""
