"""Cross-document passage deduplication using recompression.

Each window of words is anchored at a high-level recompression symbol inside it (see ``kernels.recompression``),
so identical windows have identical anchors. Only the anchors, about one per twenty words, are shuffled. An anchor
shared by several documents marks a candidate duplicate, which is verified in two steps:

1. An anchor's ``reach`` is the span covered by all the windows it anchors. If an earlier document has the same anchor
   and reach, all those windows are duplicates. This resolves exact copies and the interiors of long passages.
2. When an anchor has several distinct reaches, such as at a passage boundary, the windows are compared individually,
   but only for the first document with each reach.

Both steps compare 128-bit fingerprints. Neither generates document pairs, however many documents share a passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, struct, when, xxhash64

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import aliased_columns
from claimsift.llm.kernels.arrays import (
    byte_lengths,
    interval_mask,
    parent_indices,
    chunk_slices,
    iter_text_chunks,
)
from claimsift.llm.kernels.recompression import (
    remove_spans,
    find_anchors,
    flatten_spans,
)
from claimsift.llm.kernels.words import MIX_MULTIPLIER_2, SpanHasher, Words, mix64
from claimsift.llm.rows import (
    keeps_only_its_result,
    pack_rows,
    hint_shuffle_hash,
    text_bytes,
    unpack_rows,
)
from claimsift.scratch import materialize

# The text hash distinguishes rows that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_key"]
_DEDUPLICATED_TEXT_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeats(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` words that also occurs under a smaller doc_id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word offsets, end exclusive).
    Words are compared without normalization, and windows are matched against the original input. Each word is removed
    with its trailing whitespace; all other bytes are preserved.

    Null texts stay null. Texts shorter than a window are unchanged, and duplicates within a text or among rows with
    the same id are kept. Rows with a null id are excluded from matching. Every input row is returned, so empty input
    gives empty output. Other columns pass through, unless replaced by an output column of the same name.
    """
    if window_words < 2:
        raise InvalidInputError("A window needs at least two words")
    keyed = pack_rows(
        docs, doc_id=col("doc_id").cast("long"), text_key=xxhash64("text")
    )
    texts = keyed.filter("doc_id IS NOT NULL").select(
        *_DOCUMENT_KEY, text_bytes("row.text").alias("text")
    )

    @arrow_udf(_DEDUPLICATED_TEXT_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_batch, spans in batches:
            for chunk in chunk_slices(byte_lengths(text_batch)):
                yield pa.record_batch(
                    remove_spans(text_batch[chunk], *flatten_spans(spans[chunk]))
                ).to_struct_array()

    with_spans = keyed.join(
        hint_shuffle_hash(_find_repeated_spans(texts, window_words)),
        _DOCUMENT_KEY,
        "left",
    )
    results = with_spans.select(
        "row", remove_spans_udf(text_bytes("row.text"), "spans").alias("cut")
    ).select("row", "cut.*")
    text = when(col("row.text").isNotNull(), col("text").cast("string"))
    return unpack_rows(results, "n_words", "n_removed", "removed_spans", text=text)


@keeps_only_its_result
def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's word spans that also occur in an earlier document.

    Aggregates are materialized before being joined back so that adaptive query execution can split skewed keys.
    """
    anchors = materialize(_compute_anchors(texts, width))
    shared_keys = (
        anchors.groupBy("anchor")
        .agg(*aliased_columns(is_shared="min(doc_id) < max(doc_id)"))
        .filter("is_shared")
    )
    candidates = materialize(
        anchors.join(materialize(shared_keys.select("anchor")), "anchor", "left_semi")
    )

    reaches = materialize(
        candidates.groupBy("anchor", "reach").agg(F.min("doc_id").alias("first_doc"))
    )
    anchor_flags = reaches.groupBy("anchor").agg(
        *aliased_columns(is_disputed="min(first_doc) < max(first_doc)")
    )
    flagged_reaches = materialize(
        reaches.join(materialize(anchor_flags.filter("is_disputed")), "anchor", "left")
    )
    classified = materialize(
        candidates.join(flagged_reaches, ["anchor", "reach"]).drop("anchor", "reach")
    )
    reach_matches = classified.filter("doc_id > first_doc").selectExpr(
        *_DOCUMENT_KEY, "first AS start", f"last + {width} AS end"
    )
    ambiguous = classified.filter("doc_id = first_doc AND is_disputed")

    start_ranges = _collect_spans_by_document(
        ambiguous.selectExpr(*_DOCUMENT_KEY, "first AS start", "last + 1 AS end")
    )
    windows = materialize(
        _fingerprint_windows(
            texts.join(hint_shuffle_hash(start_ranges), _DOCUMENT_KEY), width
        )
    )
    doc_ranges = windows.groupBy("hash_a", "hash_b").agg(
        *aliased_columns(first_doc="min(doc_id)", last_doc="max(doc_id)")
    )
    duplicates = windows.join(
        materialize(doc_ranges.filter("first_doc < last_doc").drop("last_doc")),
        ["hash_a", "hash_b"],
    )
    window_matches = duplicates.filter("doc_id > first_doc").selectExpr(
        *_DOCUMENT_KEY, "start", f"start + {width} AS end"
    )
    return _collect_spans_by_document(reach_matches.union(window_matches))


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _compute_anchors(texts: DataFrame, width: int) -> DataFrame:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words(chunk["text"])
            hashes = words.hashes()
            anchors, first, last = find_anchors(words, hashes, width)
            reach_hashes = SpanHasher(mix64(hashes), MIX_MULTIPLIER_2)(
                first, last + width
            ).view(np.int64)
            doc_indices = np.searchsorted(words.bounds, first, side="right") - 1
            first, last = (
                (offsets - words.bounds[doc_indices]).astype(np.int32)
                for offsets in (first, last)
            )
            doc_keys = {name: chunk[name].take(doc_indices) for name in _DOCUMENT_KEY}
            yield pa.record_batch(
                {
                    **doc_keys,
                    "anchor": anchors,
                    "reach": reach_hashes,
                    "first": first,
                    "last": last,
                }
            )

    return texts.mapInArrow(
        extract_anchors,
        "doc_id long, text_key long, anchor long, reach long, first int, last int",
    )


def _fingerprint_windows(texts: DataFrame, width: int) -> DataFrame:
    """Fingerprint each window that starts within one of its text's ``spans``."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words(chunk["text"])
            hashes = words.hashes()
            doc_indices, *span_bounds = flatten_spans(chunk["spans"])
            starts = np.flatnonzero(
                interval_mask(
                    *(words.bounds[doc_indices] + bound for bound in span_bounds),
                    len(hashes),
                )
            )
            doc_indices = parent_indices(words.bounds)[starts]
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(doc_indices) for name in _DOCUMENT_KEY},
                    "hash_a": SpanHasher(hashes)(starts, starts + width).view(np.int64),
                    "hash_b": SpanHasher(mix64(hashes), MIX_MULTIPLIER_2)(
                        starts, starts + width
                    ).view(np.int64),
                    "start": (starts - words.bounds[doc_indices]).astype(np.int32),
                }
            )

    return texts.mapInArrow(
        fingerprint, "doc_id long, text_key long, hash_a long, hash_b long, start int"
    )
