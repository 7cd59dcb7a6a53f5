"""Table loading and sinks."""
