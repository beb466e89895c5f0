"""Run-log parsing and the reports built on it, on made-up log text."""

import datetime as dt

from tallyfeed.plans import runlogs

# made-up run logs in the tool's line format, for the parser
STOPPED = (
    "[2024-01-31 10-00-00] [INFO] === main process start ===\r\n"
    "[2024-01-31 10-00-03] [INFO] running query for 2024-01-29\r\n"
    "[2024-01-31 10-01-03] [INFO] query finished\r\n"
    "[2024-01-31 10-01-05] [INFO] writing 2024-01-29 to digital\r\n"
    "[2024-01-31 10-01-06] [INFO] running query for 2024-01-30\r\n"
    "[2024-01-31 10-01-36] [INFO] query finished\r\n"
    "[2024-01-31 10-01-37] [WARNING]no known channel in result\r\n"
    "[2024-01-31 10-01-37] [ERROR] run stopped, error on day: 2024-01-30\r\n"
    "[2024-01-31 10-01-38] [INFO] === end, total duration (s): 98 ===\r\n"
)
UP_TO_DATE = (
    "[2024-02-01 10-00-00] [INFO] === main process start ===\n"
    "[2024-02-01 10-00-01] [ERROR] feed physical already up to date\n"
    "[2024-02-01 10-00-01] [INFO] === end, total duration (s): 1 ===\n"
)
CUT_SHORT = (
    "[2024-02-02 10-00-00] [INFO] === main process start ===\n"
    "[2024-02-02 10-00-04] [INFO] running query for 2024-02-01\n"
    "[2024-02-02 10-00-09] [ERROR] statement failed: SELECT\n"
    " COUNT(*) FROM t\n"
)


def logs(spark):
    return spark.createDataFrame(
        [
            ("logs/digital/2024-01-31 10-01-00.txt", STOPPED),
            ("logs/physical/2024-02-01 10-02-00.txt", UP_TO_DATE),
            ("logs/debit_cnp/2024-02-02 10-02-00.txt", CUT_SHORT),
            ("logs/debit_cnp/empty.txt", ""),
        ],
        "log_path string, content string",
    )


def test_events_fold_continuations_and_drop_carriage_returns(spark):
    events = runlogs.parse_run_logs(logs(spark))
    rows = {(r.log_path.split("/")[1], r.seq): r for r in events.collect()}
    assert len(rows) == 9 + 3 + 3
    assert rows[("digital", 7)].level == "WARNING" and rows[("digital", 7)].message == "no known channel in result"
    assert rows[("debit_cnp", 3)].message == "statement failed: SELECT\n COUNT(*) FROM t"
    assert rows[("digital", 1)].ts == dt.datetime(2024, 1, 31, 10, 0, 0)
    assert all(not r.message.endswith("\r") for r in rows.values())


def test_run_outcomes(spark):
    out = {r.feed: r for r in runlogs.run_log_outcomes(runlogs.parse_run_logs(logs(spark))).collect()}
    assert out["digital"].outcome == "failed"
    assert out["digital"].published_days == [dt.date(2024, 1, 29)]
    assert out["digital"].rejected_day == dt.date(2024, 1, 30)
    assert out["digital"].query_seconds == 90
    assert out["physical"].outcome == "up_to_date"
    assert out["debit_cnp"].outcome == "failed" and out["debit_cnp"].query_seconds == 5


def test_run_metrics_use_line_times(spark):
    m = {r.feed: r for r in runlogs.summarize_runs(runlogs.parse_run_logs(logs(spark))).collect()}
    assert m["digital"].duration_seconds == 98 and m["digital"].errors == 1 and m["digital"].warnings == 1
    assert m["physical"].errors == 1


def test_publication_lag(spark):
    lag = runlogs.publication_lag(runlogs.parse_run_logs(logs(spark))).collect()
    assert [(r.feed, r.txn_date, r.writes, r.lag_days) for r in lag] == [("digital", dt.date(2024, 1, 29), 1, 2)]


def test_log_files_read_from_storage_parse_like_the_table(spark, scratch):
    import os

    from tallyfeed.sources.logs import read_log_files

    files = {
        "logs/digital/2024-01-31 10-01-00.txt": STOPPED,
        "logs/physical/2024-02-01 10-02-00.txt": UP_TO_DATE,
        "logs/debit_cnp/2024-02-02 10-02-00.txt": CUT_SHORT,
    }
    for rel, text in files.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
    read = read_log_files(spark, scratch)
    assert sorted((r.log_path, r.content) for r in read.collect()) == sorted(files.items())
    from_files = sorted(tuple(r) for r in runlogs.parse_run_logs(read).collect())
    from_table = sorted(tuple(r) for r in runlogs.parse_run_logs(logs(spark).where("content <> ''")).collect())
    assert from_files == from_table
