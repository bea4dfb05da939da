"""Readers and writers for source files, input tables, the warehouse and scratch space."""
