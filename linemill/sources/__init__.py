"""Sources and sinks: files, catalog tables, databases and incrementally merged tables."""
