"""Table schemas, readers, the rate-feed XML parser and the sinks jobs write to."""
