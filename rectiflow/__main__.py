"""Run one job: ``python -m rectiflow JOB FOLDER [--master URL] [--out PATH] [--layer NAME]``.

FOLDER holds the input tables (``tensor_rows.parquet`` and so on).  Jobs that
write tables put them under the session's ``spark.checkpoint.dir``; with
``--out PATH`` the job's result is also written to PATH as Parquet, otherwise
a few rows are shown.  ``--layer`` names the layer for relu_tensor_by_name.
"""

from __future__ import annotations

import argparse

from rectiflow.jobs import JOBS
from rectiflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rectiflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--layer", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"rectiflow-{args.job}", master=args.master)
    if args.layer is not None and args.job == "relu_tensor_by_name":
        result = JOBS[args.job](spark, args.folder, args.layer)
    else:
        result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
