"""Run one job by name and write its result as Parquet.

    python -m bloomscan hotspot_map /data/landed --out /tables/hotspot_map
    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt bloomscan/__main__.py hotspot_map /data/landed --out ...

Without ``--out`` the first rows are shown instead.  An existing folder at
``--out`` is never replaced.
"""

from __future__ import annotations

import argparse

from bloomscan.plans import jobs
from bloomscan.session import build_session


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(
        name for name in dir(jobs)
        if not name.startswith("_") and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="bloomscan", description="Run a bloomscan job over landed tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
