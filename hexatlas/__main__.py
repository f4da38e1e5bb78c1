"""Run one query from the command line (or under spark-submit).

    python -m hexatlas category_summary --base-dir /data/tables \\
        --param state=Northmark --param column=gap_sts --show 20
    spark-submit --py-files hexatlas.zip hexatlas/__main__.py selected_share_by_state \\
        --base-dir s3a://bucket/tables --param 'codes=["1","2"]' \\
        --out s3a://bucket/out/shares --format parquet

QUERY is the name of a function in one of the ``hexatlas.plans`` modules
taking ``(spark, base_dir, ...)``.  ``--param`` values are read as JSON when
they parse (lists, numbers) and as text otherwise.  The result is written to
``--out`` (which must not exist yet) or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from hexatlas.plans import areas, coverage, dashboard, extracts, fine, planning, protection, purchases, regions
from hexatlas.session import build_session

PLAN_MODULES = (dashboard, coverage, areas, regions, fine, extracts, purchases, planning, protection)


def resolve(name: str) -> Callable:
    """The plan function called ``name``."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.getmodule(fn) is module:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                return fn
    raise SystemExit(f"unknown query {name!r}")


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def parse_params(pairs: Sequence[str]) -> dict:
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param needs key=value, got {pair!r}")
        params[key] = _value(value)
    return params


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hexatlas", description="Run one hexatlas query.")
    parser.add_argument("query")
    parser.add_argument("--base-dir", required=True, help="folder holding the input tables")
    parser.add_argument("--param", action="append", default=[], help="query parameter key=value")
    parser.add_argument("--out", help="write the result here (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    df = resolve(args.query)(spark, args.base_dir, **parse_params(args.param))
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        elif args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
