"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Each job takes a streaming DataFrame from any source and returns a writer that is ready to start.
No watermark is used, because corrections must be applied however late they arrive. History is
therefore kept in tables rather than the state store, and each micro-batch recomputes only the
affected data.
"""
