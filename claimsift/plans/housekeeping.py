"""Maintenance jobs that take another job's output directory as their ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import read_table, read_saved_chunks


def export_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "report_files"
) -> DataFrame:
    """Export the documents in report_files or decision_files as plain files and return their paths.

    Each document is streamed to its file one chunk at a time.
    """
    chunks = read_saved_chunks(spark, data_dir, table) or read_table(
        spark, data_dir, table
    ).selectExpr("*", "0 AS piece_no")
    sorted_chunks = chunks.repartition("file_name").sortWithinPartitions(
        "file_name", "piece_no"
    )
    exported_df = (
        Outputs(spark, output_dir)
        .table("exported_files")
        .overwrite(sorted_chunks.select("file_name", "file_text"))
    )
    return exported_df.selectExpr("file_name", "input_file_name() AS path").distinct()


def compact_output(
    spark: SparkSession, data_dir: str, *, table: str = "claim_states"
) -> DataFrame:
    """Compact a saved table's versions into one to speed up reads, and return its rows."""
    output_table = Outputs(spark, data_dir).table(table)
    output_table.compact()
    return output_table.read()
