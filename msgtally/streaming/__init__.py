"""Structured Streaming building blocks: landing, per-batch counting and
acknowledgement, keyed state tables, publishing and per-file batches."""
