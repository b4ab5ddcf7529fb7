"""Property checks: strict JSON and durations against plain-Python equivalents, and
results that must not depend on how the input is partitioned."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewpulse.functions.durations import duration_seconds
from viewpulse.functions.jsontext import decode_reason

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | st.floats(allow_nan=False, allow_infinity=False, width=32)
    | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=5), inner, max_size=4),
    max_leaves=12,
)
suffixes = st.sampled_from(["", " ", "\n", " x", "}", "]", ",1", ', "\\u0001"]', "] ,[2", "{}", "'"])


def _python_strict(text: str) -> bool:
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False
    return True


def _no_duplicate_keys(text: str) -> bool:
    dup = False

    def hook(pairs):
        nonlocal dup
        keys = [k for k, _ in pairs]
        dup = dup or len(keys) != len(set(keys))
        return dict(pairs)

    try:
        json.loads(text, object_pairs_hook=hook)
    except ValueError:
        return True
    return not dup


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(json_values, suffixes, st.booleans()), min_size=1, max_size=25))
def test_strict_json_agrees_with_python(spark, cases):
    texts = [json.dumps(v, ensure_ascii=ascii_only) + suffix for v, suffix, ascii_only in cases]
    texts = [t for t in texts if _no_duplicate_keys(t)]
    if not texts:
        return
    df = spark.createDataFrame([(t.encode("utf-8"),) for t in texts], "value binary")
    got = [r[0] is None for r in df.select(decode_reason(F.col("value"))).collect()]
    assert got == [_python_strict(t) for t in texts]


def _python_duration(text):
    if text is None:
        return 0
    m = re.fullmatch(r"P(?:(\d+)W)?(?:(\d+)D)?(?:(T)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?", text)
    if not m:
        return None
    w, d, t, h, mi, s = m.groups()
    if not any([w, d, h, mi, s]) or (t and not any([h, mi, s])):
        return None
    return sum(int(x or 0) * k for x, k in zip([w, d, h, mi, s], [604800, 86400, 3600, 60, 1]))


durations = st.one_of(
    st.none(),
    st.builds(
        lambda w, d, h, m, s, frac, t: "P" + (f"{w}W" if w is not None else "") + (f"{d}D" if d is not None else "")
        + ("T" if t else "") + (f"{h}H" if h is not None else "") + (f"{m}M" if m is not None else "")
        + (f"{s}{frac}S" if s is not None else ""),
        *[st.none() | st.integers(0, 400)] * 5, st.sampled_from(["", ".5", ".999"]), st.booleans(),
    ),
    st.text(alphabet="PTWDHMS0123456789.Y ", max_size=8),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(durations, min_size=1, max_size=30))
def test_durations_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(duration_seconds(F.col("x"))).collect()]
    assert got == [_python_duration(t) for t in texts]


def test_hourly_metrics_do_not_depend_on_partitioning(spark, sf001, tmp_path):
    from tests.compare import rows_of, same_multiset
    from viewpulse.plans import analytics as A

    msgs = spark.read.parquet(f"{sf001}/snapshot_messages.parquet")
    reshuffled = str(tmp_path / "reshuffled")
    msgs.repartition(13, "offset").sortWithinPartitions(F.rand(7)).write.parquet(f"{reshuffled}/snapshot_messages.parquet")
    a = A.video_hourly(spark, sf001).toPandas()
    b = A.video_hourly(spark, reshuffled).toPandas()
    ok, why = same_multiset(rows_of(a, list(a.columns)), rows_of(b, list(b.columns)))
    assert ok, why


def test_growth_never_negative_and_points_add_up(spark, sf001):
    from viewpulse.plans import analytics as A

    hourly = A.video_hourly(spark, sf001)
    assert hourly.where("views_growth < 0 OR likes_growth < 0 OR comments_growth < 0").count() == 0
    points = hourly.agg(F.sum("data_points")).first()[0]
    flat = A.engagement_ratio(spark, sf001).where("event_timestamp IS NOT NULL AND video_id IS NOT NULL").count()
    assert points == flat
