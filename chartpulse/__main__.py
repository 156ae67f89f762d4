"""Run one job from the command line.

    python -m chartpulse <job> <base_dir> [--out <folder>] [--show N]

``job`` is the name of a job function in ``chartpulse.plans`` (for example
``top_artists_by_entries`` or ``track_share_stream``); ``base_dir`` is the
folder of landed tables.
"""

from __future__ import annotations

import argparse
import sys

from chartpulse.plans import charts, models, playlists, posts, sentiment, streams
from chartpulse.session import build_session

MODULES = (charts, playlists, posts, sentiment, models, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    args = parser.parse_args(argv)
    spark = build_session()
    result = find_job(args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
