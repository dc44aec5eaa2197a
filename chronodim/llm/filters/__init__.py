"""Document filters: toxicity, quality rules and a learned quality score."""
