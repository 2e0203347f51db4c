"""Readers and writers for Bronze, keyed tables, landing files and scratch space."""
