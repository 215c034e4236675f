"""Sources and sinks: stored tables, the event topic, the catalog and CSV
export."""
