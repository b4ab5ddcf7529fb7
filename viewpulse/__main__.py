"""Run one job from the command line.

    python -m viewpulse video_hourly /data/tables --output /data/out/video_hourly
    python -m viewpulse top_channels /data/tables --show 10 --param hours=48

Jobs are the ``(spark, data_dir)`` functions of ``viewpulse.plans``; ``--param`` passes
keyword parameters (numbers and ISO times are converted).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from viewpulse.plans import analytics, chain, collection, dashboard, store, streams, sync
from viewpulse.session import local_session

MODULES = (analytics, store, streams, dashboard, sync, collection, chain)


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="viewpulse", description="Run one viewpulse job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter name=value")
    parser.add_argument("--master", default="*", help="local cores when no cluster session exists")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = local_session(app=f"viewpulse-{args.job}", cores=args.master)
    result = available[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
