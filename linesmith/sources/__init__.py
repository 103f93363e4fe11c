"""Readers, parsers and writers for line-oriented inputs and outputs."""
