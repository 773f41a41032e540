"""Streaming jobs. Each takes a streaming DataFrame and an output directory, and can be stopped and restarted."""
