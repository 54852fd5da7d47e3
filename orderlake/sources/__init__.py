"""Table sources, dimensions and sinks."""
