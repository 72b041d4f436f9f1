"""Readers and writers for input tables, archives, CSV, JSON and incrementally written tables."""
