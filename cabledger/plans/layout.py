"""Table paths within a job's output directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cabledger.feeds import Feed
from cabledger.workspace import new_scratch_path

# Downstream consumers locate the published tables by these directory names.
MERGED_TABLE = "trip_and_trip_fare_merge"
AUDIT_TABLE = "removed_rows_track"


@dataclass(frozen=True)
class OutputPaths:
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> OutputPaths:
        """Return the paths under ``root``, defaulting to a new directory in shared scratch space."""
        return cls(root or new_scratch_path(spark, "output"))

    @property
    def merged(self) -> str:
        return f"{self.root}/{MERGED_TABLE}"

    @property
    def audit(self) -> str:
        return f"{self.root}/{AUDIT_TABLE}"

    @property
    def merged_by_pickup(self) -> str:
        return f"{self.root}/merged_by_pickup_month"

    @property
    def current_fares(self) -> str:
        return f"{self.root}/current_fares"

    @property
    def repaired(self) -> str:
        return f"{self.root}/repaired_rides"

    @property
    def repair_log(self) -> str:
        return f"{self.root}/repair_log"

    @property
    def open_rides(self) -> str:
        return f"{self.root}/open_rides"

    @property
    def cab_history(self) -> str:
        return f"{self.root}/cab_history"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def recent_history(self) -> str:
        return f"{self.root}/rides_with_history"

    @property
    def activity_sketches(self) -> str:
        return f"{self.root}/activity_sketches"

    @property
    def damaged_lines(self) -> str:
        return f"{self.root}/quarantine/damaged_lines"

    def clean(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def quarantine(self, feed: Feed) -> str:
        return f"{self.root}/quarantine/{feed.name}"
