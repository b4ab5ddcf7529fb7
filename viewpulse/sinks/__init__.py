"""Durable outputs on plain Parquet: batch-partitioned keyed tables and append-only tables."""
