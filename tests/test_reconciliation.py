"""Every raw row has one fate, and the counted ones are those of the feeds."""

from pyspark.sql import functions as F

from tallyfeed.plans import feeds
from tallyfeed.plans.reconciliation import feed_reconciliation
from tallyfeed.sources.tables import Tables

TABLES = ("digital_txn", "branch_txn_a", "branch_txn_b", "agent_txn", "debit_txn", "credit_txn")


def test_counts_add_up_to_the_tables_and_the_feeds(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    fates = feed_reconciliation(tables).cache()
    totals = {r[0]: r[1] for r in fates.groupBy("source_table").agg(F.sum("row_count")).collect()}
    assert totals == {name: tables.read(name).count() for name in TABLES}
    assert fates.where("(fate = 'bad_date') <> (txn_date is null)").count() == 0
    counted = fates.where("fate = 'counted' and txn_date between '2023-12-01' and '2024-02-29'")
    by_table = {r[0]: r[1] for r in counted.groupBy("source_table").agg(F.sum("row_count")).collect()}
    digital = feeds.digital_daily(tables.digital_txn).agg(F.sum("txn_count")).first()[0]
    agents = feeds.agent_daily(tables.agent_txn).agg(F.sum("txn_count")).first()[0]
    assert (by_table["digital_txn"], by_table["agent_txn"]) == (digital, agents)
    fates.unpersist()
