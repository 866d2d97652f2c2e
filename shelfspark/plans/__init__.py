"""Business rules and queries for the catalogue, implemented as DataFrame transformations."""
