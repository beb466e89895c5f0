"""The daily job's command line, run in its own process."""

import json
import os
import subprocess
import sys


def run_cli(*args):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    return subprocess.run(
        [sys.executable, "-m", "tallyfeed", "catch-up", *args, "--shuffle-partitions", "8"],
        capture_output=True, text=True, env=env, timeout=600,
    )


def test_dry_run_then_run_then_rerun(sf0001, scratch):
    root = os.path.join(scratch, "feeds")
    base = ["--tables", sf0001, "--root", root, "--run-date", "2024-03-01"]
    dry = run_cli(*base, "--dry-run")
    planned = {r["feed"]: r for r in map(json.loads, dry.stdout.splitlines())}
    assert set(planned) == {"digital", "physical", "debit_cnp", "credit_cnp"}
    assert not os.path.exists(root)

    first = run_cli(*base, "--seed-bookmarks")
    done = {r["feed"]: r for r in map(json.loads, first.stdout.splitlines())}
    for feed in planned:
        for field in ("outcome", "published_days", "rejected_day", "last_date"):
            assert done[feed][field] == planned[feed][field]
    assert first.returncode == (1 if any(r["outcome"] == "failed" for r in done.values()) else 0)

    again = run_cli(*base, "--feed", "digital")
    rerun = json.loads(again.stdout.splitlines()[0])
    assert rerun["published_days"] == [] and rerun["last_date"] == done["digital"]["last_date"]


def test_streams_run_under_the_session_settings(sf0001, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys\n"
        "from tallyfeed.session import build_session\n"
        "from tallyfeed.streaming.feeds import digital_stream\n"
        "from tallyfeed.plans.feeds import digital_daily\n"
        "from tallyfeed.schemas import CHANNEL_FEED\n"
        "spark = build_session(shuffle_partitions=8, checkpoint_dir=sys.argv[2] + '/ckpt', master='local[2]')\n"
        "s = digital_stream(spark, sys.argv[1] + '/digital_txn.parquet', sys.argv[2] + '/stream')\n"
        "s.run(); s.finish()\n"
        "got, want = s.result(CHANNEL_FEED), digital_daily(spark.read.parquet(sys.argv[1] + '/digital_txn.parquet'))\n"
        "print(got.exceptAll(want).count() + want.exceptAll(got).count())\n"
    )
    out = subprocess.run(
        [sys.executable, "-c", script, sf0001, scratch],
        capture_output=True, text=True, env=dict(os.environ, PYTHONPATH=repo), timeout=600,
    )
    assert out.stdout.strip().splitlines()[-1] == "0", out.stderr[-2000:]
