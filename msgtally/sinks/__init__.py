"""Outputs: the queue client interface, batched delete and send, and
append-only result tables."""
