"""Run a named job and write its result.

    python -m tallybook.cli closing_balances_partner s3://bucket/ledger s3://bucket/out \\
        --param date_end=2024-06-30 --param branches=1,2

On a cluster, ship the package with ``--py-files tallybook.zip`` and submit
this file with ``spark-submit``.

Parameters are ``name=value``: dates as ``YYYY-MM-DD``, integers as digits,
lists as comma-separated values. The result is written as Parquet (or CSV
with ``--format csv``), replacing earlier output.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from tallybook.jobs import audits, balances, controls, dimensions, drafts, exports, ingest, settlements, statements, summaries

MODULES = [balances, summaries, statements, drafts, audits, dimensions, exports, ingest, controls, settlements]


def jobs() -> dict:
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "path"]:
                out[name] = fn
    return out


def _value(text: str):
    if "," in text:
        return tuple(_value(t) for t in text.split(",") if t)
    if text.lstrip("-").isdigit():
        return int(text)
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return text


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for p in pairs:
        name, _, text = p.partition("=")
        params[name] = _value(text)
    return params


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Run a partner-ledger job.")
    ap.add_argument("job", choices=sorted(jobs()))
    ap.add_argument("path", help="folder holding the ledger tables")
    ap.add_argument("out", help="where to write the result")
    ap.add_argument("--param", action="append", default=[], help="job parameter name=value")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = ap.parse_args(argv)

    from tallybook.session import build_session, discard_saved

    spark = build_session(app=f"tallybook-{args.job}")
    df = jobs()[args.job](spark, args.path, **parse_params(args.param))
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    discard_saved(spark)


if __name__ == "__main__":
    main()
