import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimsift.llm import jobs, statements
from tests.llm.corpus import (
    make_document,
    generate_words,
    generate_prose,
    table,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (jobs.balanced_shards, statements.BALANCED_SHARDS_SQL),
    ],
    ids=["nearest_vectors", "repeated_passages", "balanced_shards"],
)
def test_job_matches_reference_sql(spark, small_data, job, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.register(
            table_name, pq.read_table(f"{small_data}/{table_name}.parquet")
        )
    result = connection.sql(statement)
    expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(
        collect_rows(job(spark, small_data).select(result.columns)), expected
    )


def test_warc_captures_returns_every_page_with_correct_size(spark, small_data):
    payload_sizes = dict(
        jobs.warc_captures(spark, small_data)
        .select("page_id", "payload_bytes")
        .collect()
    )
    assert payload_sizes == {
        page["page_id"]: len(page["html"].encode())
        for page in read_table_rows(small_data, "pages")
    }


def test_bpe_round_trip_preserves_text(spark, small_data):
    rows_by_id = collect_by_key(jobs.byte_pair_round_trip(spark, small_data), "doc_id")
    for doc in read_table_rows(small_data, "documents"):
        assert (
            rows_by_id[doc["doc_id"]]["decoded_sha256"]
            == hashlib.sha256(doc["text"].encode()).hexdigest()
        )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(spark, data):
    rows = collect_rows(jobs.language_model_scores(spark, data))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0)
        for row in rows
    )
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.85 * len(beats_baseline)


def test_quality_verdicts_match_labels(spark, data):
    verdicts = collect_by_key(jobs.quality_verdicts(spark, data), "doc_id")
    labeled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_table_rows(data, "labels")
    ]
    confusion = Counter(
        (quality, row["kept"])
        for quality, row in labeled_verdicts
        if not row["base_failed"]
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: generate_prose(200, doc_id) for doc_id in range(30)}
    unique_passage = generate_prose(300, "own")
    docs = [make_document(doc_id, text) for doc_id, text in texts.items()]
    docs += [
        make_document(40, " | ".join(generate_words(150, "menu"))),
        make_document(41, None),
        make_document(42, texts[0].replace(".", "!", 3)),
        make_document(43, f"{unique_passage}\n{generate_prose(80, 1)}"),
        make_document(44, generate_prose(100, "scarce"), lang=None, source=None),
        docs[5],
    ]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    rows = collect_rows(
        tokens_df.select(
            "doc_id", jobs.load_tokenizer().decode().cast("string").alias("text")
        )
    )

    expected = texts | {43: unique_passage, 44: generate_prose(100, "scarce")}
    assert all(
        split_words(row["text"]) == split_words(expected[row["doc_id"]]) for row in rows
    )
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert (
        copy_counts.pop(44) == 3
        and set(copy_counts.values()) == {1}
        and len(copy_counts) >= 30
        and 43 in copy_counts
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("near_dedup", [1, 3]),
        ("substring_dedup", [1, 2, 3, 3, None]),
        ("source_mixing", [1, 2, 3, 3, 4, None]),
        ("byte_pair_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_nulls_and_duplicate_rows_in_isolation(spark, name, doc_ids):
    texts = [
        (1, None),
        (2, ""),
        *((doc_id, generate_prose(60, 0)) for doc_id in (3, 3, 4, None)),
    ]
    docs_df = table(
        spark,
        [make_document(doc_id, text, lang=None, source=None) for doc_id, text in texts],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    assert Counter(row["doc_id"] for row in collect_rows(result_df)) == Counter(doc_ids)
    assert name == "byte_pair_encoding" or result_df.dtypes == docs_df.dtypes[:5]
