"""Data sources and sinks: input tables, the catalog, JSON exports and result tables."""
