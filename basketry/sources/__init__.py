"""Readers and writers: source tables, CSV extracts, the warehouse and JDBC publishing."""
