"""Readers and writers for the input tables and forecast files."""
