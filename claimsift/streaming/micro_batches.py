"""Helpers for writing streaming queries to output tables with foreachBatch."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimsift.scratch import scratch_scope
from claimsift.sources.filesystem import Location
from claimsift.sources.folders import extract_file_names
from claimsift.sources.outputs import Outputs

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    outputs: Outputs,
    stream_name: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query, calling ``write_batch`` with each micro-batch and its label.

    Stops after processing all available data, or runs indefinitely if ``trigger_interval`` is set.

    The checkpoint is stored with the outputs. On restart, Spark replays the unfinished micro-batch with the same
    rows and label, so ``write_batch`` must either upsert by key or append with the label as an idempotency key.

    Set ``state_partitions`` for streaming aggregations. ``write_batch`` then receives only the updated groups.
    """

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, f"{stream_name}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update" if state_partitions else "append")
        .foreachBatch(process_micro_batch)
        .option(
            "checkpointLocation", _get_checkpoint_location(outputs, stream_name).path
        )
        .trigger(**trigger)
    )
    with _override_shuffle_partitions(stream_df.sparkSession, state_partitions):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_micro_batch_files(outputs: Outputs, label: str) -> DataFrame:
    """Read a micro-batch's input file names from the checkpoint, the only place that records empty files."""
    stream_name, _, batch_id = label.rpartition("-")
    checkpoint = _get_checkpoint_location(outputs, stream_name)
    offset = json.loads((checkpoint / "offsets").read_note(batch_id).splitlines()[-1])[
        "logOffset"
    ]
    source_log = checkpoint / "sources" / "0" / f"{{{offset},{offset}.compact}}"
    log_entries_df = outputs.spark.read.schema("path string, batchId long").json(
        source_log.path
    )
    return extract_file_names(log_entries_df.filter(f"batchId = {offset}"))


def _get_checkpoint_location(outputs: Outputs, stream_name: str) -> Location:
    return outputs.location / "_streams" / stream_name


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    A stream keeps its initial partition count and commits one state store per partition in every micro-batch.
    """
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_count)
