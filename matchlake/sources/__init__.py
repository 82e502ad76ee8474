"""Sources and sinks: raw readers, ingestion, profiling and publishing."""
