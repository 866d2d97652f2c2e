"""Structured Streaming jobs that keep the tables of a store up to date."""
