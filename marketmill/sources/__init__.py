"""Readers and writers: input tables, the landing folder, stored tables and the catalog."""
