"""Streaming jobs over tables that arrive as files: file sinks and bucketed micro-batch merges."""
