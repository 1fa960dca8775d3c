"""Run one named job over a folder of input tables.

    python -m fleetscope JOB TABLES_DIR [--output PATH] [--show N] [--master URL]

With ``--output`` the result is written as Parquet (the folder must not
exist); otherwise the first ``--show`` rows are printed.  Jobs that store
tables or run streams write below ``spark.checkpoint.dir``, which a cluster
must set; a local run makes its own.
"""

from __future__ import annotations

import argparse
import sys

from fleetscope.config import build_session, checkpoint_root
from fleetscope.plans.registry import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"fleetscope-{args.job}")
    checkpoint_root(spark)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
