import pytest

from cabledger import workspace
from cabledger.operators.lookup import join_lookup_table
from tests.rows import count_values, count_shuffled_rows


@pytest.mark.parametrize(("limit", "shuffled"), [(10_000, 0), (10, 2_000)])
def test_hot_key_rows_are_joined_without_shuffle(spark, monkeypatch, limit, shuffled):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(6_000).selectExpr("id", "array(NULL, -1, id)[id % 3] AS key")
    key_counts = df.filter("key IS DISTINCT FROM 5").groupBy("key").count()
    lookup_df = workspace.store(
        key_counts.selectExpr("*", "coalesce(2 * key, 0) AS value")
    )
    result = join_lookup_table(df, lookup_df, "key", uses="count")
    assert result.columns == ["id", "key", "value"]
    expected = {n: (0, -2, 2 * n)[n % 3] for n in range(6_000)} | {5: None}
    assert count_values(result, "id", "value") == dict.fromkeys(expected.items(), 1)
    assert count_shuffled_rows(result, "id") == shuffled


def test_empty_lookup_table_yields_nulls(spark):
    lookup_df = spark.range(0).selectExpr("id", "1 AS uses", "2 AS value")
    assert count_values(
        join_lookup_table(spark.range(3), lookup_df, "id", "uses"), "value"
    ) == {None: 3}
