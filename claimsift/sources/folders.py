"""Read directories as file tables, with one row of file_name, modified_at and file_text per file.

Jobs write documents as *chunked* file tables: a file's content is the text of its rows, ordered by piece_no and
joined with newlines. This lets a document exceed the size limit of a single column value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from claimsift.errors import NotFoundError
from claimsift.functions.frames import aliased_columns
from claimsift.functions.sql import comma_separated
from claimsift.sources.filesystem import Location, input_file_table

_URL_DECODE_TEMPLATE = "url_decode(replace({}, '+', '%2B'))"
FILE_NAME = _URL_DECODE_TEMPLATE.format("_metadata.file_name")

# Sentinel piece_no for a document's last chunk, regardless of the chunk count.
LAST_CHUNK_NO = 2**62

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(spark: SparkSession, path) -> DataFrame:
    """Read a directory or single file as a file table. Each file must be under 2 GB, the limit for a column value."""
    if not Location(spark, path).exists():
        raise NotFoundError(f"{path} does not exist")
    files = _to_file_table(spark.read.format("binaryFile").load(str(path)))
    # Spark lists zero-byte files but returns no rows for them.
    empty_files = extract_file_names(input_file_table(files)).join(
        files, "file_name", "left_anti"
    )
    return files.unionByName(
        empty_files.selectExpr("*", "'' AS file_text", "0L AS file_size"),
        allowMissingColumns=True,
    )


def extract_file_names(uris: DataFrame) -> DataFrame:
    """Extract the URL-decoded file_name from each ``path``."""
    return uris.select(
        *aliased_columns(
            file_name=_URL_DECODE_TEMPLATE.format("substring_index(path, '/', -1)")
        )
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that includes files over a week older than the newest, which Spark skips by default."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_folder(
    spark: SparkSession, path, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory as a file table, reading each file once as it arrives."""
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _to_file_table(reader.load(str(path)))


def to_chunks(
    df: DataFrame,
    keys: Sequence[str],
    chunk_specs: Sequence[tuple[str, int | str, str]],
) -> DataFrame:
    """Expand each row into chunks, given as (file name, piece_no, text) SQL expressions. Drop chunks with null text."""
    stack_args = comma_separated(
        f"{name_expr}, bigint({chunk_no}), {text_expr}"
        for name_expr, chunk_no, text_expr in chunk_specs
    )
    chunks = df.selectExpr(
        *keys,
        f"stack({len(chunk_specs)}, {stack_args}) AS (file_name, piece_no, file_text)",
    )
    return chunks.filter("file_text IS NOT NULL").selectExpr(
        "*", "localtimestamp() AS modified_at"
    )


def concat_chunks_expr(text_column: str = "file_text") -> str:
    """Return an aggregate expression that concatenates a document's chunks in order, separated by newlines."""
    return rf"array_join(sort_array(collect_list(struct(piece_no, {text_column}))).{text_column}, '\n')"


def assemble_files(chunks: DataFrame, *keys: str) -> DataFrame:
    """Concatenate chunks into one row per file. Each document must fit in a single column value."""
    return chunks.groupBy(*keys, "file_name").agg(
        *aliased_columns(modified_at="max(modified_at)", file_text=concat_chunks_expr())
    )


def _to_file_table(files: DataFrame) -> DataFrame:
    return files.select(
        *aliased_columns(
            file_name=FILE_NAME,
            modified_at="CAST(modificationTime AS TIMESTAMP_NTZ)",
            file_text="make_valid_utf8(string(content))",
            file_size="length",
        )
    )
