"""Helpers for building small test corpora. All words, pages and addresses are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "row_no",
    "text_key",
    "group",
    "node",
    "spans",
    "weight",
    "slice_no",
    "gram",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ra",
    "sho",
    "ti",
    "vé",
    "zu",
    "an",
    "or",
    "el",
    "is",
    "ub",
    "fy",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(n_words: int, seed) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(n_words: int, seed) -> str:
    """Generate text with ten words per sentence and four sentences per line."""
    words = generate_words(n_words, seed)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def table(
    spark: SparkSession, rows: list[dict], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to three partitions, with all ``CLASHING_COLUMNS`` added."""
    spark_schema = StructType.fromDDL(schema)
    df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(3)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))


def assert_input_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[column] == "mine" for row in rows for column in CLASHING_COLUMNS
    )
