"""Data sources and sinks: input tables, CSV exports, stored layers and scratch space."""
