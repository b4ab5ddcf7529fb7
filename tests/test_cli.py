"""The command-line runner finds every job and runs one with parameters."""

from viewpulse.__main__ import _value, main


def test_parameter_values():
    assert _value("48") == 48 and _value("0.5") == 0.5 and _value("all") == "all"
    assert _value("2026-03-31T00:00:00Z").tzinfo is not None


def test_runs_a_job_to_a_new_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    main(["top_channels", sf001, "--output", out, "--param", "hours=48"])
    assert spark.read.parquet(out).count() >= 1
