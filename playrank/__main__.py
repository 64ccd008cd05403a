"""Run one job from the command line.

    python -m playrank <job> <tables_dir> [--out PATH] [--show N] [--local CORES]

Without ``--local`` the job uses the session that ``spark-submit`` provides;
``spark.checkpoint.dir`` must name shared storage. ``--out`` writes the
result as Parquet (the path must not exist); otherwise ``--show`` rows are
printed. Jobs that keep a table or take parameters accept them as options, for
example ``--table-path``, ``--model-path``, ``--as-of`` and ``--display`` of
``recommendation_feed``.
"""

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from playrank import jobs
from playrank.session import local_session


#: Options that are passed on to jobs with a parameter of that name.
JOB_OPTIONS = {
    "table_path": (str, "table to refresh or write, in place of a new one"),
    "model_path": (str, "saved model to serve"),
    "as_of": (dt.datetime.fromisoformat, "end of the trending window, as an ISO time in the session's time zone"),
    "top_n": (int, "best games scored per player"),
    "shortlist": (int, "unowned games kept per player"),
    "display": (int, "games shown per player"),
    "link_prefix": (str, "beginning of every store link"),
}


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv=None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="playrank", description="Run one playrank job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--local", type=int, metavar="CORES", help="run on a local session with this many cores")
    for name, (kind, text) in JOB_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help=text)
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in JOB_OPTIONS if getattr(args, name) is not None}
    unknown = given.keys() - inspect.signature(known[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = local_session(cores=args.local) if args.local else SparkSession.builder.getOrCreate()
    result = known[args.job](spark, args.tables_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
