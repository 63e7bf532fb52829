"""Operators for the keyed orders table, its unvalidated change feed and synthetic load-test data."""
