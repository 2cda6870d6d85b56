"""Structured Streaming: file-stream sources, exactly-once table sinks, streaming queries."""
