from pathlib import Path

import pytest

from cabledger import FARES, TRIPS, LandingError, LossError, run_monthly_job
from cabledger.plans.layout import OutputPaths
from cabledger.plans.publish import get_month_status, read_rides
from cabledger.sources import audit_log
from cabledger.sources.audit_log import read_audit
from cabledger.workspace import shared_folder
from tests.compare import assert_same_rows
from tests.rows import at, count_values, write_feed_file, fare, get_file_mtimes, trip


class SimulatedFailure(Exception):
    pass


def write_monthly_feeds(input_dir, *months):
    """Write feed files where month N has N rides, an unmatched trip, and one incomplete row per feed."""
    for month in months:
        rides = [{"pickup_datetime": at(hours=hour)} for hour in range(month)]
        extra_trips = [trip(medallion="UNPAID"), trip(trip_distance=None)]
        write_feed_file(
            input_dir, TRIPS, month, [*(trip(**key) for key in rides), *extra_trips]
        )
        write_feed_file(
            input_dir,
            FARES,
            month,
            [*(fare(**key) for key in rides), fare(tip_amount=None)],
        )


@pytest.fixture
def input_dir(tmp_path):
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path):
    return OutputPaths(str(tmp_path / "out"))


@pytest.fixture
def run(spark, input_dir, output):
    return lambda **options: run_monthly_job(
        spark, str(input_dir), output.root, **options
    )


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    """Return the baseline output paths of an uninterrupted full run on months 1 to 3."""
    base_dir = tmp_path_factory.mktemp("unbroken")
    write_monthly_feeds(base_dir, 1, 2, 3)
    run_monthly_job(spark, str(base_dir), f"{base_dir}/out")
    return OutputPaths(f"{base_dir}/out")


def assert_same_output(spark, actual, expected):
    assert_same_rows(read_rides(spark, actual), read_rides(spark, expected))
    assert_same_rows(read_audit(spark, actual.audit), read_audit(spark, expected.audit))


def test_full_run_publishes_and_audits_every_month(spark, unbroken):
    partitions = sorted(path.name for path in Path(unbroken.merged).glob("month=*"))
    assert partitions == ["month=1", "month=2", "month=3"]
    assert_same_rows(spark.read.parquet(unbroken.merged), read_rides(spark, unbroken))
    assert sorted(map(tuple, get_month_status(spark, unbroken).collect())) == [
        (month, 2, month + 1, month, month) for month in (1, 2, 3)
    ]
    audit_df = read_audit(spark, unbroken.audit).filter("file_number = '2'")
    assert sorted(map(tuple, audit_df.collect())) == [
        ("trip_data", "2", 4, 1, 25.0),
        ("trip_fare", "2", 3, 1, 1 / 3 * 100),
    ]


def test_rerun_is_idempotent_and_does_not_modify_inputs(
    spark, run, input_dir, output, unbroken
):
    write_monthly_feeds(input_dir, 1, 2, 3)
    input_mtimes = get_file_mtimes(input_dir)
    assert run() == run(months_per_step=2) == [1, 2, 3]
    assert_same_output(spark, output, unbroken)
    assert get_file_mtimes(input_dir) == input_mtimes


def test_rerun_clears_month_with_no_remaining_rides(spark, run, input_dir, output):
    write_monthly_feeds(input_dir, 1, 2)
    run()
    write_feed_file(input_dir, FARES, 2, [])
    run()
    assert count_values(read_rides(spark, output), "month") == {1: 1}
    audit_df = read_audit(spark, output.audit).filter(
        "file = 'trip_fare' AND file_number = '2'"
    )
    assert count_values(audit_df, "total_rows", "rows_removed", "removed_pct") == {
        (0, 0, 0.0): 1
    }


@pytest.mark.parametrize("incremental", [False, True])
def test_missing_file_fails_before_any_write(run, input_dir, output, incremental):
    write_monthly_feeds(input_dir, 1)
    run()
    mtimes_before = get_file_mtimes(output.root)
    write_monthly_feeds(input_dir, 2, 3)
    write_feed_file(input_dir, FARES, 3, []).write_text("")
    with pytest.raises(LandingError, match="month 3 has no trip_fare"):
        run(incremental=incremental)
    assert get_file_mtimes(output.root) == mtimes_before


def test_file_exceeding_max_removed_pct_fails_before_publishing(run, input_dir, output):
    write_monthly_feeds(input_dir, 1, 2)
    run(max_removed_pct=50)
    mtimes_before = get_file_mtimes(output.root)
    write_feed_file(input_dir, FARES, 2, [fare(total_amount=None)])
    with pytest.raises(
        LossError, match="^trip_fare file 2 would lose 100.0 % of its rows$"
    ):
        run(max_removed_pct=50)
    assert get_file_mtimes(output.root) == mtimes_before


def test_months_are_batched_by_input_size(spark, run, input_dir, output, unbroken):
    write_monthly_feeds(input_dir, 1, 2, 3)
    batches = []
    total_bytes = sum(path.stat().st_size for path in input_dir.rglob("*.csv"))
    run(bytes_per_step=total_bytes - 1, on_published=batches.append)
    assert batches == [[1, 2], [3]]
    assert_same_output(spark, output, unbroken)


def test_full_run_requires_input_files(run, output):
    with pytest.raises(LandingError, match="no trip_data files"):
        run()
    assert run(incremental=True) == []
    assert not Path(output.root).exists()


def test_incremental_run_processes_only_new_months(
    spark, run, input_dir, output, unbroken
):
    write_monthly_feeds(input_dir, 1, 2)
    assert run(incremental=True) == [1, 2]
    parquet_mtimes = {
        p: t for p, t in get_file_mtimes(output.root).items() if p.endswith(".parquet")
    }

    # Empty an already processed input file to verify that it isn't read again.
    write_feed_file(input_dir, TRIPS, 1, [])
    write_monthly_feeds(input_dir, 3)
    assert run(incremental=True) == [3]
    assert parquet_mtimes.items() <= get_file_mtimes(output.root).items()
    assert_same_output(spark, output, unbroken)

    final_mtimes = get_file_mtimes(output.root)
    assert run(incremental=True) == []
    assert get_file_mtimes(output.root) == final_mtimes


def test_redo_reprocesses_only_the_corrected_month(
    spark, run, input_dir, output, unbroken
):
    write_monthly_feeds(input_dir, 1, 2, 3)
    write_feed_file(input_dir, FARES, 2, [fare(total_amount=None)])
    run()
    mtimes_before = get_file_mtimes(f"{output.merged}/month=1")
    write_monthly_feeds(input_dir, 2)
    assert run(incremental=True, redo=[2]) == [2]
    assert_same_output(spark, output, unbroken)
    assert get_file_mtimes(f"{output.merged}/month=1") == mtimes_before


def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, run, input_dir, output, unbroken
):
    def fail_on_month_two(months):
        if months == [2]:
            raise SimulatedFailure

    write_monthly_feeds(input_dir, 1, 2, 3)
    with pytest.raises(SimulatedFailure):
        run(months_per_step=1, on_published=fail_on_month_two)
    assert count_values(read_rides(spark, output), "month") == {1: 1, 2: 2}
    assert count_values(read_audit(spark, output.audit), "file_number") == {"1": 2}

    assert run(incremental=True) == [2, 3]
    assert_same_output(spark, output, unbroken)


@pytest.mark.parametrize("moment", ["after publishing", "while the log is rewritten"])
def test_incremental_run_resumes_interrupted_redo(
    spark, run, input_dir, output, unbroken, monkeypatch, moment
):
    def fail(*_):
        raise SimulatedFailure

    def truncate_log_and_fail(audit_df, path, mode):
        if path != output.audit:
            return original_save(audit_df, path, mode)
        for file in Path(path).glob("*.parquet"):
            file.unlink()
        raise SimulatedFailure

    write_monthly_feeds(input_dir, 1, 2, 3)
    for month in (2, 3):
        write_feed_file(input_dir, FARES, month, [fare(total_amount=None)])
    run()
    write_monthly_feeds(input_dir, 2, 3)
    original_save = audit_log._save
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        if moment == "while the log is rewritten":
            patch.setattr(audit_log, "_save", truncate_log_and_fail)
        run(incremental=True, redo=[2, 3], months_per_step=1, on_published=fail)
    assert count_values(read_audit(spark, output.audit), "file_number") == {"1": 2}

    assert run(incremental=True) == [2, 3]
    assert_same_output(spark, output, unbroken)
    assert spark.read.parquet(output.audit).count() == 6


def test_run_cleans_up_staging_directories(spark, run, input_dir):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_dirs = set(shared_dir.glob("staged-*"))
    staging_dirs = []
    write_monthly_feeds(input_dir, 1)
    run(
        on_published=lambda months: staging_dirs.extend(
            set(shared_dir.glob("staged-*")) - existing_dirs
        )
    )
    assert staging_dirs
    assert not any(path.exists() for path in staging_dirs)
