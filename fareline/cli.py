"""Run one job over a folder of input tables and store its result as Parquet.

    python -m fareline --list
    python -m fareline JOB DATA_DIR OUTPUT [--param NAME=VALUE ...] [--work-dir DIR]
    spark-submit --py-files fareline.zip fareline/cli.py JOB DATA_DIR OUTPUT ...

``--work-dir`` sets ``spark.checkpoint.dir`` when the cluster configuration
does not name one.  Parameters take the type of the job's default value.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from fareline.jobs import dashboards, events, fhv, ingest, quality, reports, streams, tips, warehouse

JOB_MODULES = [warehouse, reports, fhv, quality, events, streams, ingest, tips, dashboards]


def available_jobs() -> dict:
    """Every public function of the job modules taking ``(spark, data_dir, ...)`` and returning a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                jobs[name] = fn
    return jobs


def _typed(fn, name: str, text: str):
    param = inspect.signature(fn).parameters.get(name)
    if param is None:
        raise SystemExit(f"unknown parameter {name!r}")
    default = param.default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, (list, tuple)):
        return type(default)(x.strip() for x in text.split(","))
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--work-dir")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a known JOB, DATA_DIR and OUTPUT (see --list)")

    from fareline.session import build_session
    spark = build_session(f"fareline-{args.job}")
    if args.work_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.work_dir)
    fn = jobs[args.job]
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _typed(fn, name, value)
    result = fn(spark, args.data_dir, **params)
    result.write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
