"""Batch jobs that load, build, validate and publish a warehouse."""
