"""Handling of files that a vendor resends. Each resend is a full file for its month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from cabledger.feeds import FARES, FEEDS, SHUFFLE_KEY, Feed
from cabledger.operators.cleaning import filter_complete_rows, select_required_columns
from cabledger.operators.stacking import add_feed_name
from cabledger.plans.layout import OutputPaths
from cabledger.plans.publish import publish_audited
from cabledger.sources.monthly import (
    filter_by_months,
    list_months,
    read_months,
    write_months,
)
from cabledger.workspace import stored_briefly

CURRENT_FARE_SCHEMA = f"{FARES.schema_of(FARES.required)}, resent boolean, month int"


def compare_deliveries(original: DataFrame, resent: DataFrame, feed: Feed) -> DataFrame:
    """Count the unchanged, removed and added rows for each resent month.

    Rows are compared on all columns as multisets: a row that appears three times in the original
    and twice in the resend counts as two unchanged rows and one removed row.
    """
    combined = (
        filter_by_months(original, list_months(resent))
        .selectExpr("*", "false AS is_resent")
        .unionByName(resent.selectExpr("*", "true AS is_resent"))
    )
    row_counts = combined.groupBy("month", *feed.columns).agg(
        expr("count_if(NOT is_resent) AS first_rows"),
        expr("count_if(is_resent) AS resent_rows"),
    )
    totals = row_counts.groupBy("month").agg(
        F.sum("first_rows").alias("first_rows"),
        F.sum("resent_rows").alias("resent_rows"),
        F.sum(least("first_rows", "resent_rows")).alias("unchanged_rows"),
    )
    return add_feed_name(totals, feed).selectExpr(
        "*",
        "first_rows - unchanged_rows AS removed_rows",
        "resent_rows - unchanged_rows AS added_rows",
    )


def republish_resent(
    original: Mapping[Feed, DataFrame],
    resent: Mapping[Feed, DataFrame],
    output: OutputPaths,
    max_removed_pct: float | None = None,
) -> list[int]:
    """Republish and re-audit the months in which either feed was resent, and return those months.

    A feed that wasn't resent uses its original file. Other months are neither read nor written.
    A corrupt export leaves its month empty, unless ``max_removed_pct`` aborts the job first.
    """
    resent_months = {feed: set(list_months(df)) for feed, df in resent.items()}
    months = set().union(*resent_months.values())

    def get_latest_delivery(feed: Feed) -> DataFrame:
        retained = filter_by_months(
            original[feed], months - resent_months.get(feed, set())
        )
        return retained.unionByName(resent[feed]) if feed in resent else retained

    if not months:
        return []
    return publish_audited(
        {feed: get_latest_delivery(feed) for feed in FEEDS}, output, max_removed_pct
    )


def _prepare_current_fares(fares: DataFrame, resent: bool) -> DataFrame:
    return select_required_columns(
        filter_complete_rows(fares, FARES), FARES
    ).withColumn("resent", lit(resent))


def store_fares(fares: DataFrame, output: OutputPaths) -> None:
    """Write the complete fares of an original delivery as the initial load for ``upsert_fares``."""
    write_months(
        _prepare_current_fares(fares, resent=False),
        output.current_fares,
        list_months(fares),
    )


def upsert_fares(resent: DataFrame, output: OutputPaths) -> list[int]:
    """Upsert resent fares by key and return the months that were rewritten.

    The complete resent rows for a key replace all of its stored rows. Keys that are missing from
    the resend or have only incomplete rows are left as is, so a corrupt export causes no data loss.
    """
    updates = _prepare_current_fares(resent, resent=True)
    months = list_months(updates)
    if months:
        existing = read_months(
            resent.sparkSession, output.current_fares, CURRENT_FARE_SCHEMA, months
        )
        with stored_briefly(updates.select(*SHUFFLE_KEY).distinct()) as updated_keys:
            unchanged = existing.join(updated_keys, list(SHUFFLE_KEY), "left_anti")
            write_months(unchanged.unionByName(updates), output.current_fares, months)
    return months


def read_current_fares(spark: SparkSession, output: OutputPaths) -> DataFrame:
    fares = read_months(spark, output.current_fares, CURRENT_FARE_SCHEMA)
    return fares.select(*FARES.required, "month", "resent")
