"""Readers and writers for typed tables, raw lines, exports and job output directories."""
