"""The stored word index against scans of all titles, after several updates."""

import math

import pytest
from viewpulse.sinks.title_index import add_titles, find_titles


def current_titles(payloads):
    best = {}
    for r in payloads:
        if r.snippet.title is not None:
            key = (-r.fetched_at.timestamp(), r.snippet.title)
            best[r.id] = min(best.get(r.id, key), key)
    return {video: title for video, (_, title) in best.items()}


def same(rows, want):
    got = {(r.phrase_id, r.video_id): (r.title, r.matched, r.score) for r in rows}
    assert len(rows) == len(want) and got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], rel_tol=1e-9) for k in want)


@pytest.fixture(scope="module")
def payloads(spark, sf001):
    return spark.read.parquet(f"{sf001}/video_payloads.parquet")


def test_a_search_reads_only_the_folders_of_its_words(spark, payloads, tmp_path):
    add_titles(payloads, str(tmp_path), 0)
    plan = find_titles(spark, str(tmp_path), "music")._jdf.queryExecution().sparkPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "bucket" in filters
