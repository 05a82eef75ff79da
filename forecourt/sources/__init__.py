"""Data sources and sinks: the database, the lake, the warehouse and keyed tables."""
