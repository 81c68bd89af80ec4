"""Run one job from the command line.

    python -m ordermill <job> <feed_folder> [--output PATH] [--show N] [--master URL]

Under spark-submit, ship the package with ``--py-files`` and submit a script
that calls ``ordermill.__main__.main()``; the master then comes from spark-submit.

``<job>`` is a function of ``ordermill.plans`` (for example ``loyalty.customer_spend``
or ``deliveries.revenue``) or of ``ordermill.streaming.jobs`` (``streams.stream_loyalty_points``).
The result is written as Parquet to ``--output`` (replacing it), or shown.
"""

from __future__ import annotations

import argparse
import importlib

from ordermill.session import build_session

MODULES = {
    "loading": "ordermill.plans.loading",
    "loyalty": "ordermill.plans.loyalty",
    "deliveries": "ordermill.plans.deliveries",
    "analytics": "ordermill.plans.analytics",
    "streams": "ordermill.streaming.jobs",
}


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function:
        raise SystemExit(f"job must be one of {sorted(MODULES)} followed by '.<function>', got {name!r}")
    job = getattr(importlib.import_module(MODULES[module]), function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermill", description="Run an ordermill job over a feed folder.")
    parser.add_argument("job", help="module.function, e.g. loyalty.customer_spend")
    parser.add_argument("feed_folder", help="folder holding <feed>.parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"ordermill-{args.job}", master=args.master)
    result = job(spark, args.feed_folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
