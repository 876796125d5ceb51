"""Run one job from the command line.

    python -m staffline list
    python -m staffline <job> <input_folder> [--param name=value ...] [--output <new folder>]
                        [--format parquet|json|csv] [--show N]

or the same arguments after ``spark-submit --py-files staffline.zip -m staffline``.
The result is written to ``--output`` (which must not exist yet) or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from staffline import jobs
from staffline.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if callable(fn) and not name.startswith("_") and inspect.isfunction(fn)
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "path"]}


def _parse_param(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, {"none": None, "true": True, "false": False}.get(value.lower(), value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staffline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job's plan (numbers are read as numbers)")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.job == "list":
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in known or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder; try 'list'")
    params = dict(_parse_param(p) for p in args.param)
    spark = build_session()
    result = known[args.job](spark, args.input, **params)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
