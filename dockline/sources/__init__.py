"""Readers and writers: input tables, CSV extracts, published folders and databases."""
