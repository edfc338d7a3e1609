"""Streaming query execution and state management across micro-batches."""
