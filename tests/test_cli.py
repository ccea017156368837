import pytest

from cabledger.catalog import discover_queries
from cabledger.cli import main
from cabledger.feeds import FARES, TRIPS
from cabledger.plans.warehouse import Warehouse
from cabledger.streaming.matching import read_live_merge
from tests.rows import count_values, write_feed_file, fare, trip


@pytest.fixture
def input_dir(spark, tmp_path):
    write_feed_file(tmp_path / "in", TRIPS, 1, [trip(), trip(vendor_id=None)])
    write_feed_file(tmp_path / "in", FARES, 1, [fare()])
    return tmp_path / "in"


def cabledger(*args):
    return main([str(arg) for arg in args])


def test_run_and_status(input_dir, tmp_path, capsys):
    assert cabledger("run", input_dir, tmp_path / "out") == 0
    assert cabledger("run", input_dir, tmp_path / "out", "--incremental") == 0
    assert cabledger("status", tmp_path / "out") == 0
    stdout = capsys.readouterr().out
    assert stdout.startswith("Published months: 1\nNothing new.\n")
    assert "|1|2|1|1|1|" in stdout.replace(" ", "")


def test_warehouse_and_erase(spark, input_dir, tmp_path, capsys):
    write_feed_file(input_dir, TRIPS, 2, [trip(hack_license="BO")])
    write_feed_file(input_dir, FARES, 2, [fare(hack_license="BO")])
    assert cabledger("run", input_dir, tmp_path / "out") == 0
    assert cabledger("warehouse", tmp_path / "out", tmp_path / "star", 2) == 0
    assert count_values(
        spark.read.parquet(f"{tmp_path}/star/facts"), "month", "driver_key"
    ) == {(2, 1): 1}
    assert cabledger("erase", tmp_path / "out", "--retention-months", 1) == 0
    assert capsys.readouterr().out.endswith("Rewritten months: 1\n")
    assert cabledger("warehouse", tmp_path / "out", tmp_path / "star", 1) == 0
    rides = Warehouse(f"{tmp_path}/star").rides(spark)
    assert count_values(rides, "month", "hack_license", "cab_key") == {
        (1, None, None): 1,
        (2, "BO", 1): 1,
    }


def test_missing_file_is_reported_without_traceback(input_dir, tmp_path, capsys):
    write_feed_file(input_dir, TRIPS, 2, [trip()])
    assert cabledger("run", input_dir, tmp_path / "out") == 1
    assert "month 2 has no trip_fare files" in capsys.readouterr().err


def test_import_and_query(spark, input_dir, tmp_path):
    assert cabledger("import", input_dir, tmp_path / "data") == 0
    options = ("--save", tmp_path / "result", "--output-dir", tmp_path / "out")
    assert cabledger("query", "null_audit", tmp_path / "data", *options) == 0
    for table_path in (tmp_path / "result", tmp_path / "out" / "removed_rows_track"):
        assert count_values(spark.read.parquet(str(table_path)), "removed_pct") == {
            50.0: 1,
            0.0: 1,
        }


def test_watch(spark, input_dir, tmp_path):
    assert cabledger("watch", "merge", input_dir, tmp_path / "live") == 0
    assert count_values(
        read_live_merge(spark, f"{tmp_path}/live"), "medallion", "month"
    ) == {("CAB", 1): 1}


def test_list_describes_every_query(capsys):
    assert cabledger("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
