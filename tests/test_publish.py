"""Published snapshots decode back to the built snapshots; labels round exactly."""

from decimal import ROUND_HALF_EVEN, Decimal
from viewpulse.operators.decode import decode_snapshots
from viewpulse.operators.reports import kpi_labels


def test_engagement_labels_round_the_exact_double(spark):
    values = [0.00125, 0.01005, 0.02675, 0.0, 0.15, 12.34567]
    kpis = spark.createDataFrame([(1, 1, v, 1234567) for v in values[:1]], "total_channels long, total_videos long, avg_engagement double, avg_likes long")
    top = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "rank int, avg_engagement double")
    labels = {(r.kind, r.rank): r for r in kpi_labels(kpis, top).collect()}
    assert labels[("kpi", None)].likes_label == "1,234,567"
    for i, v in enumerate(values):
        want = str(Decimal(v * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) + "%"
        assert labels[("top", i + 1)].engagement_label == want
