"""Command line for the daily job: catch every feed up from its bookmark.

    python -m tallyfeed catch-up --tables /data/tables --root /data/feeds \\
        [--run-date 2024-03-01] [--feed digital] [--max-days 7] [--dry-run]

``--root`` holds ``output/`` (the day files) and ``state/`` (bookmarks and
run history). On first use, ``--seed-bookmarks`` copies the stored bookmark
and run-history tables from ``--tables`` into the state folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from tallyfeed.config import DEFAULT_FIRST_DATE, FAILED, FEEDS
from tallyfeed.plans import catchup
from tallyfeed.session import build_session
from tallyfeed.sources.tables import Tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyfeed")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("catch-up", help="publish every pending day that passes its check")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--root", required=True, help="folder for output/ and state/")
    run.add_argument("--run-date", default=dt.date.today().isoformat())
    run.add_argument("--first-date", default=DEFAULT_FIRST_DATE.isoformat())
    run.add_argument("--feed", choices=FEEDS, action="append", help="feed to run (default: all)")
    run.add_argument("--max-days", type=int, help="publish in rounds of at most this many days")
    run.add_argument("--dry-run", action="store_true", help="plan only; write nothing")
    run.add_argument("--seed-bookmarks", action="store_true", help="copy stored bookmarks and history first")
    run.add_argument("--shuffle-partitions", type=int, default=2000)
    run.add_argument("--checkpoint-dir", help="shared folder for intermediate results (default: <root>/checkpoints)")
    args = parser.parse_args(argv)

    spark = build_session(shuffle_partitions=args.shuffle_partitions)
    if args.checkpoint_dir or spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir or f"{args.root.rstrip('/')}/checkpoints")
    tables = Tables(spark, args.tables)
    feeds = args.feed or list(FEEDS)
    if args.dry_run:
        runs = [r for r in catchup.dry_run_all(spark, tables, args.run_date, args.first_date) if r.feed in feeds]
    else:
        state = catchup.FeedState(spark, args.root)
        if args.seed_bookmarks:
            state.bookmarks.seed(tables.feed_bookmarks)
            state.history.seed(tables.feed_run_history)
        runs = []
        if not args.max_days and len(feeds) == len(FEEDS):
            feeds = []
            runs = catchup.catch_up_all(spark, tables, state, args.run_date, args.first_date)
        for feed in feeds:
            if args.max_days:
                try:
                    runs += catchup.backfill_in_batches(
                        spark, tables, state, feed, args.run_date, args.max_days, args.first_date
                    )
                except Exception as exc:  # a failing feed must not stop the others
                    last = state.bookmarks.latest(feed)
                    runs.append(catchup.FeedRun(feed, FAILED, [], None, last, error=f"{type(exc).__name__}: {exc}"))
            else:
                runs.append(catchup.safe_catch_up(spark, tables, feed, state, args.run_date, args.first_date)[0])
    for r in runs:
        print(json.dumps({"feed": r.feed, "outcome": r.outcome, "published_days": [d.isoformat() for d in r.published_days],
                          "rejected_day": r.rejected_day and r.rejected_day.isoformat(),
                          "last_date": r.last_date and r.last_date.isoformat(), "error": r.error}))
    return 1 if any(r.outcome == "failed" for r in runs) else 0


if __name__ == "__main__":
    raise SystemExit(main())
