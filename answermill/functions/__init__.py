"""Column expressions shared by the operators.

Functions named `*_sql` return SQL strings. Each `Column` operation is a JVM call, which adds up
to seconds on a wide table, whereas a SQL string is sent in a single call.
"""
