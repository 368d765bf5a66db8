"""Command line: run one job over a folder of tables and write its result.

    python -m userpulse <job> <tables_dir> [--warehouse DIR] [--out DIR] [--master URL] [--set NAME=VALUE ...]

<job> is a function of `userpulse.plans` or `userpulse.streaming.jobs` taking
(spark, tables_dir); `--out` writes the returned rows as Parquet, otherwise the
first rows are printed. `--set` gives the job's other parameters, such as base_url, run_date and
run_id of fetch_to_summary_run. `python -m userpulse --list` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from userpulse.plans import elt, history, inferred_load, ingest, landing, models, salvage, summaries
from userpulse.session import build_session
from userpulse.streaming import jobs as streams


# Shared inputs of the jobs, not jobs themselves.
_HELPERS = {"attempts", "catalog", "judged", "landed_lines"}


def job_table() -> dict:
    out = {}
    for module in (summaries, ingest, history, inferred_load, landing, elt, salvage, models, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in _HELPERS and params[:2] == ["spark", "tables_dir"]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="userpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--warehouse")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = job_table()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    fn = jobs[args.job]
    spark = build_session(args.master)
    kwargs = dict(pair.split("=", 1) for pair in args.set)
    if args.warehouse and "warehouse" in inspect.signature(fn).parameters:
        kwargs["warehouse"] = args.warehouse
    if args.warehouse and "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = args.warehouse
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
