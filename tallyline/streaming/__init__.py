"""Structured Streaming transforms and the functions that start the live jobs."""
