"""Ready-made queries. Each takes a session and the folder of the input tables.

A query that stores tables builds a warehouse of its own in the shared scratch folder. The
`*_sql` modules state the same results in DuckDB SQL, and the tests compare the two.
"""
