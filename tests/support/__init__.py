"""Test helpers: file writers, synthetic input tables and pure-Python reference implementations."""
