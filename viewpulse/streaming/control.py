"""Helpers to run, stop and inspect streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def stop_after_batches(q: StreamingQuery, n: int, timeout_s: float = 600.0) -> None:
    """Stop ``q`` once ``n`` more micro-batches with input have completed."""
    deadline = time.monotonic() + timeout_s
    while q.isActive and time.monotonic() < deadline:
        done = [p for p in q.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= n:
            break
        time.sleep(0.1)
    q.stop()
    if q.exception() is not None:
        raise q.exception()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to end; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def rows_dropped_by_watermark(q: StreamingQuery) -> int:
    """Total input rows that stateful operators dropped as late, over the recent progress."""
    total = 0
    for p in q.recentProgress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
