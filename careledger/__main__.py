"""Run one job from the command line.

    python -m careledger plans.reports.revenue_ranking /data/registry \\
        --param fiscal_year=2024 --param limit=50 --out /data/reports/ranking

The job is named by its module path below ``careledger`` and function name;
parameters are ``name=value`` pairs (numbers and ``true``/``false``/``none``
are converted).  The result is written as Parquet to ``--out``, or its
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    low = text.lower()
    if low in ("none", "null"):
        return None
    if low in ("true", "false"):
        return low == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="careledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path and function, e.g. plans.views.regional_year_summary")
    parser.add_argument("root", help="folder holding the stored tables (<table>.parquet)")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    module, _, name = args.job.rpartition(".")
    fn = getattr(importlib.import_module(f"careledger.{module}"), name)
    params = dict(p.split("=", 1) for p in args.param)

    from careledger.session import get_session

    spark = get_session(app_name=f"careledger {args.job}")
    df = fn(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
