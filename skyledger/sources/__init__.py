"""Readers and writers for the database, published outputs, CSV files and lookup tables."""
