"""Structured Streaming jobs: restartable sources, labelled sinks, watermarked
windows, late-row capture, stateful alerts and patterns, and continuous
change replication."""
