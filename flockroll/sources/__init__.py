"""Readers and writers for tables, published versions, export files, dumps and mirrors."""
