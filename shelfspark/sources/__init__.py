"""Readers and writers for input folders, the versioned store, text dumps and databases."""
