"""Sources and sinks: declared schemas, raw readers, ingestion jobs and writers."""
