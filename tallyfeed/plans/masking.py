"""Copies of the card tables that don't say who the merchants are.

Numbers and names of merchants are replaced by a keyed rule, row by row: the
tables need no list of replacements, rows added later get the same ones, and the
card feeds count and sum the same purchases under new names.
"""

from __future__ import annotations

import hmac
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.config import DEFAULT_END, DEFAULT_START
from tallyfeed.functions.columns import merchant_number
from tallyfeed.plans.feeds import feed_query
from tallyfeed.sources.storage import new_work_dir
from tallyfeed.sources.tables import Tables, table_path

MASKED_TABLES = ("debit_txn", "credit_txn", "merchant_snapshot")
ROUNDS = 4
LOW = 0xFFFFFFFF


def derived_key(secret: str, purpose: str) -> str:
    """A key of its own for each use, from which the secret can't be told."""
    return hmac.new(secret.encode("utf-8"), purpose.encode("utf-8"), "sha256").hexdigest()


def _digest(key: str, text: Column) -> Column:
    """A keyed 256-bit hash as hex digits; the inner one hides where it starts."""
    return F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), text), 256)), 256)


def _mixed(half: Column, key: Column) -> Column:
    """32 bits that depend on a half and the key."""
    return F.conv(F.substring(F.sha2(F.concat(key, half.cast("string")), 256), 1, 8), 16, 10).cast("long")


def _halves(left: Column, right: Column) -> Column:
    return F.struct(left.alias("left"), right.alias("right"))


def masked_number(number: Column, key: str) -> Column:
    """Another 64-bit integer for each 64-bit integer, never the same one.

    A Feistel network shuffles all integers; the one after the shuffled number
    is shuffled back. This is one to one, and leaves no number where it was."""
    keys = [F.lit(f"{key}:{turn}:") for turn in range(ROUNDS)]

    def next_number(x: Column) -> Column:
        carry = F.when(x["right"] == LOW, 1).otherwise(0)
        return _halves((x["left"] + carry).bitwiseAND(F.lit(LOW)), (x["right"] + 1).bitwiseAND(F.lit(LOW)))

    shuffled = F.aggregate(
        F.array(*keys),
        _halves(F.shiftrightunsigned(number, 32), number.bitwiseAND(F.lit(LOW))),
        lambda x, k: _halves(x["right"], x["left"].bitwiseXOR(_mixed(x["right"], k))),
        next_number,
    )
    return F.aggregate(
        F.array(*reversed(keys)),
        shuffled,
        lambda x, k: _halves(x["right"].bitwiseXOR(_mixed(x["left"], k)), x["left"]),
        lambda x: F.shiftleft(x["left"], 32).bitwiseOR(x["right"]),
    )


def masked_code(code: Column | str, secret: str) -> Column:
    """Codes that are read as equal numbers become one new number, and others
    text that is no number. NULL stays NULL."""
    number = merchant_number(code)
    text = F.concat(F.lit("x"), F.substring(_digest(derived_key(secret, "code"), F.col(code)), 1, 32))
    return F.when(number.isNotNull(), masked_number(number, derived_key(secret, "number")).cast("string")).otherwise(text)


def masked_name(name: Column | str, secret: str) -> Column:
    """Equal names become one new name, and others another. NULL stays NULL."""
    return F.concat(F.lit("merchant "), F.substring(_digest(derived_key(secret, "name"), F.col(name)), 1, 32))


def masked(table: DataFrame, secret: str) -> DataFrame:
    """The table with its merchants' numbers and names replaced."""
    if not secret:
        raise ValueError("the secret must not be empty")
    rules = {"merchant_code": masked_code, "merchant_name": masked_name}
    return reduce(lambda df, c: df.withColumn(c, rules[c](c, secret)), [c for c in rules if c in table.columns], table)


def write_masked_copy(tables: Tables, target: str, secret: str) -> Tables:
    """Write the masked card tables and register to the new folder ``target``.

    Only the declared columns are copied, since others could name a merchant.
    Rows stay in their order and partitions, and nothing is shuffled."""
    for name in MASKED_TABLES:
        masked(tables.read(name), secret).write.parquet(table_path(target, name))
    return Tables(tables.spark, target)


def card_feeds(tables: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Both card feeds in one table, with column ``feed``."""
    debit, credit = [feed_query(tables, f, start, end).select(F.lit(f).alias("feed"), "*") for f in ("debit_cnp", "credit_cnp")]
    return debit.unionByName(credit)


# ---------------------------------------------------------------- jobs on a folder


def run_masked_test_copy(spark: SparkSession, tables_dir: str, secret: str | None = None):
    """The card feeds on a masked copy. Without a secret a new one is drawn, so
    that nobody can repeat the replacements."""
    copy = write_masked_copy(Tables(spark, tables_dir), new_work_dir(spark, "masked"), secret or secrets.token_hex(32))
    return card_feeds(copy)
