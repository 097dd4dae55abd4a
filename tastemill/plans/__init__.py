"""Idempotent batch jobs that compose operators and publish their output tables to a warehouse."""
