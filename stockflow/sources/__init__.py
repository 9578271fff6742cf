"""Sources and sinks: the event topic, tables, CSV files and the daily archive."""
