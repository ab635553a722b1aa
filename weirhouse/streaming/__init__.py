"""Topic-to-bronze and bronze-to-silver streaming pipelines and their sinks."""
