from cabledger.reports.revenue import match_refunds_to_charges, rollup_vendor_totals
from tests.rows import count_values, fare, make_fares_df, trip, make_trips_df


def test_rollup_without_rides_returns_only_grand_total(spark):
    totals_df = rollup_vendor_totals(
        make_trips_df(spark, trip()), make_fares_df(spark, fare(month=2))
    )
    assert count_values(totals_df, *totals_df.columns) == {
        ("total", None, None, 0, 0, None, None): 1
    }


def test_refunds_match_charges_across_files(spark):
    charges = [fare(medallion=cab) for cab in ("FULL", "FULL", "PART", "OVER", "KEPT")]
    refund_amounts = {"FULL": -13, "PART": -5, "OVER": -20, "NONE": -13}
    refunds = [
        fare(medallion=cab, total_amount=amount, month=2)
        for cab, amount in refund_amounts.items()
    ]
    result_df = match_refunds_to_charges(make_fares_df(spark, *charges, *refunds))
    assert count_values(result_df, "medallion", "charge_month", "status") == {
        ("FULL", 1, "full"): 1,
        ("PART", 1, "partial"): 1,
        ("OVER", 1, "excess"): 1,
        ("NONE", None, "no_charge"): 1,
    }
