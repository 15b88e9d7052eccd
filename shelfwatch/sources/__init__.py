"""Table readers, snapshot-file parsing and sinks."""
