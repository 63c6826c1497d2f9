"""Sources and sinks for records and tables."""
