"""Run a job from the command line: `python -m tallyard JOB DATA_DIR`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from tallyard.plans.catalog import all_jobs
from tallyard.session import build_session
from tallyard.sources.stored import StoredTable


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or all_jobs()
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tallyard",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output", help="store the result and side tables here; else show some rows"
    )
    parser.add_argument(
        "--options", type=json.loads, default={}, help="further arguments, as JSON"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)

    job, options = jobs[args.job], args.options
    if args.output and "output" in inspect.signature(job).parameters:
        options = {"output": args.output, **options}
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **options)
    if args.output:
        StoredTable(spark, f"{args.output}/result").replace(result)
    else:
        result.show()


if __name__ == "__main__":
    main()
