"""Helper for starting checkpointed streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers a micro-batch every ``interval``, such as ``"5 minutes"``.

    Without an interval, the query processes all available input and stops. The checkpoint is
    stored next to the job's tables because their batch IDs are tied to it.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return checkpointed_writer.trigger(**trigger).start()
