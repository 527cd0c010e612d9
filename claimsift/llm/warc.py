"""Write pages as WARC files, read WARC records, and assemble them into one row per capture.

All I/O uses Spark's built-in text reader and writer. Archives can therefore be stored on any file system that the
session can access, are streamed rather than loaded into memory, and a retried task leaves no partial file.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    md5,
    sha1,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.llm.kernels.arrays import CHUNK_BYTES, byte_lengths, chunk_slices
from claimsift.llm.kernels.warc_format import (
    RECORD_START,
    build_capture_records,
    gzip_members,
    parse_records,
)
from claimsift.llm.rows import broadcast_if_small, text_bytes
from claimsift.scratch import materialize
from claimsift.sources.filesystem import Location

RECORD_SCHEMA = """
    file_name string, record_id string, record_type string, target_uri string, captured_at string,
    concurrent_to array<string>, refers_to string, http_head string, fields map<string, string>,
    payload binary, payload_bytes long, payload_digest string
"""

_HEADER_BYTES = 1024


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Write pages (page_id, url, html) as ``.warc.gz`` files in a new directory, one file per task.

    Each page produces a response, a request and a metadata record with its page_id, all timestamped ``captured_at``
    (default: now). Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    page_id stores the payload, and the others get a revisit record that refers to it.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Whitespace and non-ASCII
    characters in a url are percent-encoded. A null page_id sorts lowest. Duplicate rows write the same capture
    again. Empty input produces an empty archive, and extra columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    keyed_pages = (
        pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            text_bytes("html").alias("payload"),
        )
        .withColumn("sha1", unhex(sha1("payload")))
        .withColumn(
            "capture_key", unhex(md5(to_json(struct("page_id", "url", "sha1"))))
        )
    )
    originals = (
        keyed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "capture_key")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
        .drop("n_pages")
    )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(byte_lengths(batch["payload"])):
                captures = (
                    build_capture_records(page, warc_date)
                    for page in batch[chunk_slice].to_pylist()
                )
                # Strip the trailing zero byte; the writer's line separator restores it.
                members = [
                    gzip_members(records, compression_level)[:-1]
                    for records in captures
                ]
                yield pa.record_batch({"members": pa.array(members, pa.binary())})

    compressed = keyed_pages.join(
        broadcast_if_small(originals), "sha1", "left"
    ).mapInArrow(compress_batches, "members binary")
    compressed.select(col("members").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    output_location = Location(pages.sparkSession, output_dir)
    for name in output_location.names():
        if name.endswith(".txt"):
            (output_location / name).rename(
                output_location / f"{name.removesuffix('.txt')}.warc.gz"
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    ``payload`` is the record block without its HTTP head. Its size and base32 SHA-1 are computed, not read from
    headers. ``fields`` holds the entries of a metadata block, keyed by lowercase name. A corrupt record fails the
    job with an error that names its file.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(byte_lengths(batch["piece"]))
        )
        fragments = (
            row
            for chunk in chunks
            for row in zip(chunk["file_path"].to_pylist(), chunk["piece"].to_pylist())
        )
        records, buffered_bytes = [], 0
        # Gzip files are not splittable, so one task receives all fragments of a file, in order.
        for file_name, rows in groupby(fragments, itemgetter(0)):
            for record in parse_records(map(itemgetter(1), rows), file_name):
                records.append(record)
                buffered_bytes += record["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    text = spark.read.text(
        path, lineSep=RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    return text.selectExpr("_metadata.file_path", "binary(value) AS piece").mapInArrow(
        parse_batches, schema
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit: ``capture_id``, ``response``, and ``requests`` and ``metadata`` arrays.

    ``records`` must have record_id, record_type and concurrent_to. All its columns are nested in the output, so
    drop unneeded columns first, especially the payload.

    Crawlers write the concurrent-to link in either direction, and some link metadata to the request; all three
    forms are resolved, including across files. Missing requests or metadata yield an empty array, and duplicates
    of them are removed. Duplicate responses yield duplicate rows. Records not linked to a capture, such as
    warcinfo, are dropped.
    """
    materialized = materialize(
        records.select(
            "record_id", "record_type", "concurrent_to", struct("*").alias("record")
        )
    )
    captures = materialized.where(
        "record_type IN ('response', 'revisit')"
    ).withColumnRenamed("record_id", "capture_id")
    parts = materialized.where(
        "record_type IN ('request', 'metadata')"
    ).withColumnRenamed("record_id", "part_id")

    def get_links(record_type: str) -> DataFrame:
        return parts.where(f"record_type = '{record_type}'").selectExpr(
            "explode(concurrent_to) AS capture_id", "part_id"
        )

    # Deduplicate one side of each join first; otherwise a capture stored n times would fan out to n * n rows.
    capture_links = captures.selectExpr(
        "capture_id", "explode(concurrent_to) AS part_id"
    )
    direct_links = capture_links.union(get_links("request")).distinct()
    metadata_links = get_links("metadata").toDF("named_id", "part_id")
    indirect_links = metadata_links.join(
        direct_links.toDF("capture_id", "named_id").hint("merge"), "named_id"
    )
    links = (
        direct_links.union(metadata_links)
        .union(indirect_links.select("capture_id", "part_id"))
        .distinct()
    )
    linked_parts = (
        parts.select("part_id", "record")
        .dropDuplicates(["part_id"])
        .join(links.hint("merge"), "part_id")
    )
    # Materialize so that adaptive query execution can split partitions skewed by a heavily duplicated capture.
    parts_by_capture = materialize(
        linked_parts.groupBy("capture_id").agg(collect_list("record").alias("parts"))
    ).hint("merge")
    id_comparator = (
        "(a, b) -> int(a.record_id > b.record_id) - int(a.record_id < b.record_id)"
    )
    sorted_parts_expr = f"array_sort(coalesce(parts, array()), {id_comparator})"
    return captures.join(parts_by_capture, "capture_id", "left").selectExpr(
        "capture_id",
        "record AS response",
        f"filter({sorted_parts_expr}, part -> part.record_type = 'request') AS requests",
        f"filter({sorted_parts_expr}, part -> part.record_type = 'metadata') AS metadata",
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` of the capture that holds a revisit's payload.

    The column is null for responses, and for revisits whose original is not in ``captures``.
    """
    materialized = materialize(captures.drop("original"))
    referenced_ids = (
        materialized.select(col("response.refers_to").alias("capture_id"))
        .dropna()
        .distinct()
    )
    matched = materialized.join(
        broadcast_if_small(referenced_ids), "capture_id", "left_semi"
    ).dropDuplicates(["capture_id"])
    originals = broadcast_if_small(
        matched.selectExpr(
            "capture_id AS original_id", "struct(response, metadata) AS original"
        )
    )
    joined = materialized.join(
        originals, col("response.refers_to") == originals["original_id"], "left"
    )
    return joined.drop(originals["original_id"])
