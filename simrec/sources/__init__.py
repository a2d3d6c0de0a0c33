"""Table readers, text parsers and sinks."""
