"""Run one job from the command line.

    python -m placement_analytics governance_report /data/ads --as-of 2025-05-08T04:00:00Z \
        --param site_id=MLB --param max_rows_per_cluster=50 --output /data/out/report

Without --output the first rows are shown; with it the result is written as
Parquet (replacing that folder). Parameters are given as name=value; values
that read as JSON (numbers, lists, null) are passed as such, others as text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from placement_analytics import jobs
from placement_analytics.session import build_session


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="placement_analytics", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding <table>.parquet for each input")
    parser.add_argument("--as-of", help="reporting instant, ISO 8601; default now")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    kwargs = {}
    for item in args.param:
        name, _, text = item.partition("=")
        kwargs[name] = _value(text)
    if args.as_of is not None:
        if "as_of" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no reporting instant")
        kwargs["as_of"] = args.as_of

    spark = build_session()
    result = fn(spark, args.base_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
