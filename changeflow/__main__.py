"""Run one job from the command line.

    python -m changeflow JOB TABLES_FOLDER [OUTPUT_FOLDER]

``JOB`` is the name of a function in ``changeflow.plans`` (for example
``change_counts_hourly``). The result is written as Parquet to
``OUTPUT_FOLDER`` when given, else every row is printed as JSON.
"""

from __future__ import annotations

import argparse
import inspect

from changeflow.plans import capture_jobs, feed_jobs, health_jobs, state_jobs
from changeflow.session import start
from changeflow.streaming.sinks import print_rows

MODULES = (feed_jobs, state_jobs, capture_jobs, health_jobs)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output", nargs="?")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    result = job(start(args.job), args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print_rows(result)


if __name__ == "__main__":
    main()
