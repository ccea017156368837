import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number

from cabledger.operators.numbering import add_row_numbers
from tests.compare import assert_same_rows
from tests.rows import settings


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_window_function_without_partition_skew(spark, tmp_path, by):
    df = spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 500 ELSE id % 700 END AS team",
        "id * 7919 % 6007 AS score",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(
            df, "place", [desc("score")], by, str(tmp_path / "ranges")
        )
    expected_row_number = row_number().over(
        Window.partitionBy(*by).orderBy(desc("score"))
    )
    assert_same_rows(
        numbered_df, df.withColumn("place", expected_row_number.cast("long"))
    )
    range_sizes = (
        spark.read.parquet(str(tmp_path / "ranges")).groupBy("_range").count().collect()
    )
    assert max(size for _, size in range_sizes) < 1_200


def test_empty_input_returns_empty_result(spark):
    assert add_row_numbers(spark.range(0), "place", ["id"]).isEmpty()
