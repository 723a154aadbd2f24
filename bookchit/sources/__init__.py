"""Readers and writers for input files, output files and incrementally updated tables."""
