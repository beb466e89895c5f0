"""Row comparison helpers shared by the tests."""

import datetime as dt
import decimal
import os


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')"
            )
    rows = con.sql(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_key)


def assert_same_rows(left: list[tuple], right: list[tuple]):
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"{a} != {b}"
