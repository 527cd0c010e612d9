from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit, octet_length

from claimsift.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_document,
    generate_prose,
    table,
)
from tests.support import collect_rows

DOCS = [
    *(make_document(i, generate_prose(5 + i * 7 % 90, i)) for i in range(200)),
    *[make_document(50, "the same row again")] * 100,
    make_document(None, "no id"),
    make_document(300, None),
    make_document(301, ""),
]


def size_of(row: dict) -> int:
    return len((row["text"] or "").encode())


def test_shards_are_contiguous_balanced_and_gapless(spark, as_if_large, tmp_path):
    sharded_df = assign_shards(
        table(spark, DOCS).withColumn("shard", lit("old")), 7, octet_length("text")
    )
    rows = sorted(collect_rows(sharded_df), key=lambda row: (row["shard"], row["slot"]))
    assert_input_columns_preserved(rows)
    assert [row["doc_id"] for row in rows] == [
        None,
        *sorted(doc["doc_id"] for doc in DOCS if doc["text"] != "no id"),
    ]
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert list(shards) == list(range(7))
    for shard_rows in shards.values():
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(map(size_of, shard_rows)) - sum(map(size_of, DOCS)) / 7) <= max(
            map(size_of, DOCS)
        )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, shard_rows in shards.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(shard_rows)))


def test_oversized_row_is_assigned_to_shard_containing_its_midpoint(spark):
    docs_df = table(
        spark,
        [
            make_document(1, "a"),
            make_document(2, "b" * 2_000_000),
            make_document(3, "c"),
            make_document(4, None),
        ],
    )
    sharded_df = assign_shards(docs_df, 5, length("text")).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(map(tuple, sharded_df.collect())) == [
        (1, 0, 0),
        (2, 2, 0),
        (3, 4, 0),
        (4, 4, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), 3, length("text")).collect() == []
