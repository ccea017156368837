"""Drill-down for the audit counts: the rejected rows and the null columns that cause them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from cabledger.feeds import TRIP_KEY, Feed
from cabledger.operators.audit import AUDITED_COLUMN
from cabledger.operators.cleaning import incomplete_rows
from cabledger.operators.stacking import add_feed_name
from cabledger.sources.monthly import list_months, read_months, write_months


def quarantine(df: DataFrame, feed: Feed, path: str) -> DataFrame:
    """Write the rejected rows with all columns, partitioned by month, and return that table."""
    write_months(incomplete_rows(df, feed), path, list_months(df))
    schema = f"{feed.schema}, missing_columns string, month int"
    return read_months(df.sparkSession, path, schema)


def describe_rejected_rows(quarantined: DataFrame, feed: Feed) -> DataFrame:
    """Return each rejected row's key, its missing columns, and whether the audit counted it."""
    return add_feed_name(quarantined, feed).selectExpr(
        "file",
        "month",
        *TRIP_KEY,
        "missing_columns",
        f"{AUDITED_COLUMN} IS NOT NULL AS in_audit",
    )


def profile_nulls(df: DataFrame, feed: Feed) -> DataFrame:
    """Count nulls, NaNs and rows rejected solely because of a column, per month and column.

    Unlike the audit, this counts every row.
    """

    def build_profile_expr(name: str, data_type: str) -> str:
        is_required = name in feed.required
        nan_count = f"count_if(isnan({name}))" if data_type == "float" else "0L"
        sole_cause_count = (
            f"count_if({name} IS NULL AND lacking = 1)" if is_required else "0L"
        )
        return (
            f"struct('{name}' AS column_name, {is_required} AS required, count(*) AS row_count, "
            f"count_if({name} IS NULL) AS null_count, {nan_count} AS nan_count, "
            f"{sole_cause_count} AS sole_cause_count)"
        )

    missing_count = " + ".join(f"int({name} IS NULL)" for name in feed.required)
    profile_structs = ", ".join(build_profile_expr(*field) for field in feed.fields)
    monthly_profiles = (
        df.withColumn("lacking", expr(missing_count))
        .groupBy("month")
        .agg(expr(f"array({profile_structs})").alias("profiles"))
    )
    return add_feed_name(monthly_profiles.select("month", inline("profiles")), feed)
