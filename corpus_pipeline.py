"""Corpus preprocessing: quality filtering, near-duplicate and substring deduplication, mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and returns the documents for the next stage. The last returns token IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from claimsift.llm.jobs import SOURCE_WEIGHTS, load_tokenizer, read_corpus
from claimsift.llm.mixing import cycling_weights, emit_copies, plan_mix
from claimsift.llm.near_duplicates import drop_near_duplicates
from claimsift.llm.quality import drop_low_quality
from claimsift.llm.repeats import remove_repeats
from claimsift.scratch import materialize, new_scratch_location, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each near-duplicate class."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages from all but their first document, dropping documents that lose every word."""
    deduplicated_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduplicated_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to match their target weights. Upsampled documents appear as duplicate rows."""
    plan_df = plan_mix(docs.select(*DOCUMENT_COLUMNS), cycling_weights(SOURCE_WEIGHTS))
    return emit_copies(plan_df).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE into ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded_df = docs.select(
        "doc_id", "lang", "source", load_tokenizer().encode().alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory.

    See each operator for how it handles nulls, duplicate rows and unusual text. Columns outside
    ``DOCUMENT_COLUMNS`` are dropped, and empty input produces an empty result.
    """
    docs = read_corpus(spark, sf_dir, "documents", *DOCUMENT_COLUMNS)
    for _, stage in STAGES:
        location = new_scratch_location(spark)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), location)
    return docs
