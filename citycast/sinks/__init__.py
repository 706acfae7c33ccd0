"""Sinks: stage files, catalog tables, atomic and keyed appends, JDBC databases."""
