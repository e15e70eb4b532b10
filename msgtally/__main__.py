"""Run one job by name and write its result table.

    python -m msgtally JOB TABLES OUT
    spark-submit --py-files msgtally.zip msgtally/__main__.py JOB TABLES OUT
    python -m msgtally --client yourpackage.queues:make_client JOB TABLES OUT
    python -m msgtally --list

Jobs that send or delete messages need ``--client``, the factory of a queue
client (see ``msgtally.sinks.queue_client``).
``TABLES`` is the folder holding ``<table>.parquet``; the result is
appended to the Parquet table ``OUT``. Streaming jobs need
``spark.checkpoint.dir`` set to shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    """Every job runnable from a tables folder and a queue client, by name."""
    from msgtally.plans import stream_jobs, table_jobs

    found = {}
    for module in (table_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "base"]
                        and all(p.default is not inspect.Parameter.empty or p.name == "client_factory"
                                for p in params[2:]))
            returns_rows = inspect.signature(fn).return_annotation == "DataFrame"
            if returns_rows and not name.startswith("_") and fn.__module__ == module.__name__ and runnable:
                found[name] = fn
    return found


def needs_client(job) -> bool:
    return "client_factory" in inspect.signature(job).parameters


def main(argv: list[str] | None = None) -> int:
    """List the jobs, or run one and append its result to a Parquet table."""
    parser = argparse.ArgumentParser(prog="msgtally", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--client", help="queue client factory, as module:callable")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a job from --list, the tables folder and an output path")

    job = available[args.job]
    if needs_client(job) and not args.client:
        parser.error(f"{args.job} talks to a queue: name its client with --client")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"msgtally-{args.job}").getOrCreate()
    options = {"client_factory": args.client} if needs_client(job) else {}
    job(spark, args.tables, **options).write.mode("append").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
