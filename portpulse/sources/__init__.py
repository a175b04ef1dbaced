"""Readers: the stored tables, raw CSV logs and port-statistics replies."""
