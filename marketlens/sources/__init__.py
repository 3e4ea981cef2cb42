"""Table sources and CSV sinks and readers."""
