"""Readers and writers for input tables, raw responses, CSV histories and job-managed tables."""
