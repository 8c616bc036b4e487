"""Readers and writers for source files, stored tables and scratch space."""
