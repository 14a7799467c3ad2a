"""Structured Streaming jobs that ingest collector files as they arrive.

Runs can arrive weeks late and must still be processed, so no watermark could safely evict state.
The streams are therefore stateless in Spark: each batch goes to a store whose tables hold the state.
"""
