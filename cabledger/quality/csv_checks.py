"""Checks for malformed CSV input that a permissive, positional read would hide.

The checks take a feed's raw lines: ``file_name``, ``line_no`` (the header is 1), ``line_text``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    from_csv,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    split,
    translate,
)

from cabledger.feeds import Feed
from cabledger.sources.csv_feed import CSV_PARSE_OPTIONS, NON_BLANK_PATTERN
from cabledger.sources.landing import parse_file_month

# Matches a double-quoted field up to its closing quote, or to the end of the line if unterminated.
_QUOTED_FIELD_PATTERN = r'(\A|,)(?:"[^"]*(?:"|\z))+'


def _filter_feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.filter(parse_file_month("file_name", feed).isNotNull())


def _count_fields(line_column: str) -> Column:
    return (
        regexp_count(regexp_replace(line_column, _QUOTED_FIELD_PATTERN, "$1"), lit(","))
        + 1
    )


def damaged_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the data lines with the wrong field count or a field that fails to parse as its type.

    ``first_bad_column`` is the leftmost unparseable field, and ``rejected`` indicates whether
    cleaning will drop the row. Lines go through the same parser as in the monthly job; only corrupt
    records are parsed again, as strings, to distinguish invalid fields from empty ones.
    """
    data_lines = _filter_feed_lines(lines, feed).filter(
        (col("line_no") > 1) & col("line_text").rlike(NON_BLANK_PATTERN)
    )
    parse_options = {**CSV_PARSE_OPTIONS, "columnNameOfCorruptRecord": "complaint"}
    typed_record = from_csv(
        "line_text", f"{feed.schema}, complaint string", parse_options
    )
    string_schema = ", ".join(f"{name} string" for name in feed.columns)
    string_record = from_csv("line_text", string_schema, CSV_PARSE_OPTIONS)
    malformed = data_lines.filter(typed_record["complaint"].isNotNull()).withColumns(
        {"typed": typed_record, "as_text": string_record}
    )
    invalid_field_cases = " ".join(
        f"WHEN typed.{name} IS NULL AND as_text.{name} IS NOT NULL THEN '{name}'"
        for name in feed.columns
    )
    return malformed.select(
        "file_name",
        "line_no",
        _count_fields("line_text").alias("cell_count"),
        expr(f"CASE {invalid_field_cases} END").alias("first_bad_column"),
        expr(" OR ".join(f"typed.{name} IS NULL" for name in feed.required)).alias(
            "rejected"
        ),
        "line_text",
    )


def detect_header_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the positions at which a file's header differs from the feed's schema.

    Leading and trailing spaces and ASCII case are ignored. If the column counts differ, the
    shorter list of names is padded with nulls.
    """
    name_pairs = arrays_zip(
        lit(list(feed.columns)).alias("expected"),
        split("line_text", ",").alias("found"),
    )
    header_fields = (
        _filter_feed_lines(lines, feed)
        .filter("line_no = 1")
        .select("file_name", posexplode(name_pairs).alias("index", "name"))
        .selectExpr(
            "file_name",
            "index + 1 AS position",
            "name.expected AS expected_name",
            "trim(name.found) AS found_name",
        )
    )
    lowercase_name = translate("found_name", ascii_uppercase, ascii_lowercase)
    return header_fields.filter(~lowercase_name.eqNullSafe(col("expected_name")))
