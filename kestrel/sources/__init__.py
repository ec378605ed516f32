"""Readers, parsers and writers for plain and delimited text."""
