"""Which merchant numbers are one business.

Numbers that ever carried the same name belong together, directly or through
others, so that a chain, a renamed shop or another spelling of a name doesn't
split a business in reports by merchant name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.functions.columns import merchant_number, trim_spaces
from tallyfeed.operators.components import connected_components
from tallyfeed.sources.storage import saved
from tallyfeed.sources.tables import Tables, conform


def merchant_businesses(merchant_snapshot: DataFrame) -> DataFrame:
    """Each merchant number with the least number of its business and how many
    numbers that has. Names are compared in lower case, without spaces at both
    ends; blank names link nothing.

    A name links its numbers to the least of them, so that the links are never
    more than the distinct pairs of number and name."""
    register = conform(merchant_snapshot, "merchant_snapshot")
    named = saved(
        register.select(
            merchant_number("merchant_code").alias("merchant_number"), F.lower(trim_spaces("merchant_name")).alias("name")
        )
        .where(F.col("merchant_number").isNotNull())
        .distinct(),
        "merchant-names",
    )
    names = named.where(F.col("name") != "")
    least = names.groupBy("name").agg(F.min("merchant_number").alias("least"))
    joined = connected_components(names.join(least, "name"), "merchant_number", "least")
    numbers = (
        named.select("merchant_number")
        .distinct()
        .join(joined.withColumnRenamed("node", "merchant_number"), "merchant_number", "left")
        .select("merchant_number", F.coalesce("component", "merchant_number").alias("business_number"))
    )
    sizes = numbers.groupBy("business_number").agg(F.count(F.lit(1)).alias("members"))
    return numbers.join(sizes, "business_number").select("merchant_number", "business_number", "members")


# ---------------------------------------------------------------- jobs on a folder


def run_merchant_businesses(spark, tables_dir):
    return merchant_businesses(Tables(spark, tables_dir).merchant_snapshot)
