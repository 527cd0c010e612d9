"""Jobs that run each corpus operator with production settings on a full table in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). Each job returns one audit row per input row, with digests instead of full text.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from claimsift.errors import InvalidInputError
from claimsift.llm.kernels.warc_format import PAGE_ID_FIELD
from claimsift.llm.language_model import LanguageModel
from claimsift.llm.mixing import cycling_weights, plan_mix
from claimsift.llm.near_duplicates import near_duplicate_classes
from claimsift.llm.quality import evaluate_quality
from claimsift.llm.repeats import remove_repeats
from claimsift.llm.rows import text_bytes, word_count
from claimsift.llm.sharding import assign_shards
from claimsift.llm.tokenizer import BytePairTokenizer
from claimsift.llm.url_filter import UrlRule, filter_urls
from claimsift.llm.vector_search import PivotIndex, quantize_embedding
from claimsift.llm.warc import (
    assemble_captures,
    read_warc,
    resolve_revisits,
    write_warc,
)
from claimsift.parallel import MEGABYTE, repartition_small_scan
from claimsift.scratch import materialize, new_scratch_location

VECTOR_SCALE = 256
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 24
ID_BYTES = 8
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule("net", "/", allow=False),
    UrlRule("example.net", "/en/", allow=True),
    UrlRule("example.com", "/de/", allow=False),
    UrlRule("org", "/fr/", allow=True),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, key column first. Small tables are repartitioned across all cores."""
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns),
        bytes_per_core=16 * MEGABYTE,
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    if not (vocab_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InvalidInputError(
            f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    return BytePairTokenizer.from_rank_file(Path(vocab_dir) / RANK_FILE)


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose ID is a multiple of ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = materialize(
        embeddings.select(
            "vec_id", quantize_embedding("embedding", VECTOR_SCALE).alias("vector")
        )
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def warc_captures(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC and return each payload's size, its digest and the page that stores it."""
    warc_dir = archive_dir or new_scratch_location(spark).path
    write_warc(
        read_corpus(spark, data_dir, "pages", "page_id", "url", "html"), warc_dir
    )
    records = read_warc(spark, warc_dir).drop(
        "payload", "http_head", "file_name", "target_uri", "captured_at"
    )

    def extract_page_id(metadata_col: str) -> Column:
        return get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast("long")

    def resolve_payload_field(name: str) -> Column:
        return coalesce(f"original.response.{name}", f"response.{name}").alias(name)

    return resolve_revisits(assemble_captures(records)).select(
        extract_page_id("metadata").alias("page_id"),
        resolve_payload_field("payload_bytes"),
        resolve_payload_field("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        size("requests").alias("n_requests"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on 90% of the documents, then score both the training and held-out sets."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = LanguageModel.fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2, 3, and return the number of words sampled per document."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "source", "text")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    plan = plan_mix(doc_sizes, cycling_weights(SOURCE_WEIGHTS), size=col("size"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark each document as kept unless it fails the base rules or is a group outlier."""
    quality_df = evaluate_quality(
        read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to character models trained on the rule-labelled URLs."""
    classified_df = filter_urls(
        read_corpus(spark, data_dir, "pages", "page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "accept_probability"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token IDs and the decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return docs.select("doc_id", tokenizer.encode().alias("token_ids")).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode(), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in earlier documents, and return a digest of the remaining text."""
    deduped_df = remove_repeats(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = N_SHARDS
) -> DataFrame:
    """Partition the documents, ordered by ID, into shards of nearly equal byte size (text plus ID)."""
    doc_sizes = read_corpus(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (length(text_bytes()).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        doc_sizes, n_shards, col("size"), order=["doc_id", "size", "text_crc32"]
    )
    return sharded_df.selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, identified by the smallest doc_id in the class."""
    return near_duplicate_classes(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    )
