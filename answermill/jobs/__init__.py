"""Warehouse build stages. Each job reads and writes the tables of a `Warehouse`."""
