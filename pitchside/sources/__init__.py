"""Sources and sinks: typed table scans, CSV, split and feature stores, run records."""
