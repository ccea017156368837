"""Audit counts of the rows that cleaning removes from each monthly file.

The audit counts non-null medallions, so a row with a null medallion is removed but appears in
neither count. ``total_rows - rows_removed`` still equals the number of rows kept. To count every
row instead, pass ``counted="month"``, a column that is never null.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from cabledger.feeds import Feed
from cabledger.functions import ColumnOrName, as_column
from cabledger.functions.values import percentage
from cabledger.operators.cleaning import REJECT_FLAG, flag_nulls
from cabledger.operators.stacking import union_tables, add_feed_name
from cabledger.sources.tables import create_local_df

AUDITED_COLUMN = "medallion"


def total_rows(counted: ColumnOrName = AUDITED_COLUMN) -> Column:
    return count(counted).alias("total_rows")


def rows_removed(counted: ColumnOrName = AUDITED_COLUMN) -> Column:
    return count_if(col(REJECT_FLAG) & as_column(counted).isNotNull()).alias(
        "rows_removed"
    )


def union_flagged_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union all feeds, adding the feed name and reject flag to each row."""
    return union_tables(
        add_feed_name(flag_nulls(df, feed.required), feed) for feed, df in feeds.items()
    )


def tag_provenance(df: DataFrame) -> DataFrame:
    """Put the string columns ``file`` and ``file_number`` (which replaces ``month``) first."""
    other_cols = (name for name in df.columns if name not in ("file", "month"))
    return df.selectExpr("file", "string(month) AS file_number", *other_cols)


def _to_audit_rows(counts: DataFrame) -> DataFrame:
    removed_pct = percentage("rows_removed", "total_rows")
    return tag_provenance(counts).withColumn("removed_pct", removed_pct)


def audit_feeds(
    feeds: Mapping[Feed, DataFrame], counted: str = AUDITED_COLUMN
) -> DataFrame:
    """Return one audit row per feed and month with data. Supports streaming DataFrames."""
    grouped = union_flagged_feeds(feeds).groupBy("file", "month")
    return _to_audit_rows(grouped.agg(total_rows(counted), rows_removed(counted)))


def null_audit(
    feeds: Mapping[Feed, DataFrame],
    months: Collection[int] = (),
    counted: str = AUDITED_COLUMN,
) -> DataFrame:
    """Return one audit row per feed for each month present in any feed or listed in ``months``.

    A feed with no rows in one of these months gets zero counts.
    """
    flagged_df = union_flagged_feeds(feeds)
    if months:
        months_df = create_local_df(
            flagged_df.sparkSession, [(month,) for month in months], "month int"
        )
        flagged_df = union_tables([flagged_df, months_df])

    def build_feed_counts(feed: Feed) -> Column:
        feed_col = when(col("file") == feed.name, col(counted))
        return struct(
            lit(feed.name).alias("file"), total_rows(feed_col), rows_removed(feed_col)
        )

    monthly_counts = flagged_df.groupBy("month").agg(
        array(*map(build_feed_counts, feeds)).alias("feeds")
    )
    return _to_audit_rows(monthly_counts.select("month", inline("feeds")))
