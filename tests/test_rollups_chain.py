"""Roll-ups against the rows they stand for, and the whole chain against its parts."""

import math
from datetime import datetime, timedelta, timezone

from viewpulse.operators import quality, reports, rollups
from viewpulse.plans import chain, dashboard


def figures_plainly(rows, spans):
    """Headline figures of every full hour and span, by going through all rows."""
    hour = timedelta(hours=1)
    ends = {r.ts if not (r.ts.minute or r.ts.second or r.ts.microsecond) else r.ts.replace(minute=0, second=0, microsecond=0) + hour for r in rows}
    found = {}
    for end in ends:
        for span in spans:
            near = [r for r in rows if end - span * hour <= r.ts <= end]
            mean = lambda values: sum(values) / len(values) if values else 0.0
            found[end, span] = (
                len({r.channel_id for r in near}), sum(r.video_count or 0 for r in near),
                mean([r.avg_engagement for r in near if r.avg_engagement is not None]), mean([r.avg_likes for r in near if r.avg_likes is not None]),
            )
    return found


def same_figures(rows, want):
    got = {(r.as_of, r.hours): tuple(r)[2:] for r in rows}
    assert len(rows) == len(want) and got.keys() == want.keys()
    for key, figures in want.items():
        assert got[key][:2] == figures[:2] and all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(got[key][2:], figures[2:]))


def test_history_equals_the_rows_it_stands_for(spark, sf001):
    stats = quality.valid_channel_stats(spark.read.parquet(f"{sf001}/channel_stats.parquet"))
    rows = reports.with_stored_ts(stats).where("ts is not null").collect()
    spans = (24, 168, 720)
    same_figures(dashboard.kpi_history(spark, sf001).collect(), figures_plainly(rows, spans))


def test_ends_of_a_look_back_and_roll_ups_in_parts(spark):
    """Made-up rows right on the hour, just beside it and before 1970."""
    start = datetime(2024, 1, 1, 5, tzinfo=timezone.utc)
    times = [start + timedelta(hours=h, microseconds=us) for h in (0, 1, 23, 24, 25, 49, 100) for us in (-1, 0, 1)] + [datetime(1969, 12, 31, 22, 30, tzinfo=timezone.utc)]
    rows = [(f"c{i % 5}", t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), i if i % 4 else None, i / 7, None) for i, t in enumerate(times)]
    stats = spark.createDataFrame(rows, "channel_id string, timestamp string, video_count long, avg_engagement double, avg_likes double")
    parts = [rollups.hourly_rollups(stats.where(f"hash(timestamp) % 2 {test}")) for test in ("= 0", "<> 0")]
    want = figures_plainly(reports.with_stored_ts(stats).collect(), (1, 3, 24, 50))
    same_figures(rollups.kpi_history(parts[0].union(parts[1]), (1, 3, 24, 50)).collect(), want)
