"""Readers and writers for input tables, result files, stored tables and the experiment log."""
