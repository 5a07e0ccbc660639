"""Readers and writers for input files, the registry, the message log, tables and reports."""
