"""Readers of the stored tables and of the broker messages, batch and streaming."""
