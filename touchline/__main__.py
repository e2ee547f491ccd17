"""Command line: list the jobs, run one over a folder of raw tables, or run
the live tables over a landing folder.

    python -m touchline list
    python -m touchline run player_career_stats /data/football --show 20
    python -m touchline run team_form /data/football --out /tables/team_form
    python -m touchline live /landing/stream /data/football /live --once
"""

from __future__ import annotations

import argparse
import inspect

from touchline import queries
from touchline.session import build_session


def jobs() -> dict:
    """Public jobs of ``touchline.queries`` taking ``(spark, root)``."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == queries.__name__ and params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    lv = sub.add_parser("live", help="keep the live tables current from a landing folder")
    lv.add_argument("landing")
    lv.add_argument("root", help="folder of the raw tables (for history and the win model)")
    lv.add_argument("target", help="folder for the live tables and their checkpoints")
    lv.add_argument("--once", action="store_true", help="stop when the landing folder is consumed")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    if args.command == "run":
        df = jobs()[args.job](spark, args.root)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return
    from touchline.streaming import live, runner
    runner.save_history(spark, args.root)
    handles = runner.run_live_pipeline(spark, args.landing, queries.newest_model(spark, args.root),
                                       args.target, available_now=args.once)
    for q in handles.values():
        live.run_to_end(q)


if __name__ == "__main__":
    main()
