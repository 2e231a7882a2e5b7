"""Jobs over a stored index: ingest, rebuild, delete and clear, plus the named queries."""
