"""Structured Streaming jobs: incremental rollup and continuously maintained tables."""
