"""Data sources and sinks: input tables, named graphs, stored tables and scratch storage."""
