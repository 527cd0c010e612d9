"""Near-duplicate document clustering using Order MinHash and banded alignment.

Identical texts are first deduplicated into one *node*. Nodes that share a signature fall into the same *bucket* and
form candidate pairs, which become edges if their word alignment meets the similarity threshold. The classes are the
connected components of this graph, and can be found by aligning only a few of the candidates:

1. Each node is aligned with one other: the most common leader (smallest node) of its buckets. This connects a group
   of near-duplicates in time linear in its size.
2. Only buckets that still span multiple components are revisited, and only for pairs from different components.
   Buckets with the same leader mostly overlap, so they are merged into one *pool* of distinct texts. Large pools are
   split into blocks, and each task compares two blocks. It prunes most pairs with a lossless bound on word overlap,
   aligns the remaining candidates, and emits only the edges needed to connect them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    md5,
    monotonically_increasing_id,
    posexplode,
    unhex,
)

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.llm.components import (
    compose_labels,
    connected_components,
    relabel_nodes,
    resolve_roots,
)
from claimsift.llm.kernels.alignment import (
    are_similar,
    link_tile,
    pack_sequences,
    unpack_sequences,
)
from claimsift.llm.kernels.arrays import to_list_array, iter_text_chunks
from claimsift.llm.kernels.order_minhash import order_minhash_signatures
from claimsift.llm.kernels.words import Words
from claimsift.llm.rows import (
    keeps_only_its_result,
    pack_rows,
    hint_shuffle_hash,
    text_bytes,
    unpack_rows,
)
from claimsift.operators.lookups import join_null_safe
from claimsift.scratch import materialize

# Fixed overhead added to each member's word count, so that blocks of short texts also have a bounded number of pairs.
_MEMBER_WORDS = 256


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Matching settings. ``similarity`` is the threshold on 1 - word edit distance / word count of the longer text.

    Texts whose k-mers have Jaccard index J and appear in the same order share a given signature with probability
    J ** kmers_per_signature. With the defaults, the false negative rate is 1 in 10 ** 16 at J = 0.5, and about 1 in 100
    if a fifth of the words are changed at random. Texts without a common k-mer are never candidates. ``block_words``
    only affects task size.
    """

    similarity: float = 0.8
    kmer_words: int = 5
    kmers_per_signature: int = 2
    n_signatures: int = 128
    block_words: int = 1 << 18

    def __post_init__(self):
        counts = (
            self.kmer_words,
            self.kmers_per_signature,
            self.n_signatures,
            self.block_words,
        )
        if not 0 < self.similarity <= 1 or min(counts) < 1:
            raise InvalidInputError(
                "similarity must be above 0 and at most 1, and the other settings at least 1"
            )


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return doc_id, ``class_id`` (the class's smallest doc_id) and ``class_size`` (its row count) for each row.

    Null, empty and blank texts have no words and form one class. Texts shorter than a k-mer match only if their
    words are identical. Duplicate rows are preserved. A class with only null ids has a null class_id. Empty input
    returns no rows, and other columns are ignored.
    """
    return _assign_classes(docs, settings).select(
        "doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate to exactly one row per class, keeping the row with the smallest doc_id and all its columns."""
    key_cols = ["doc_id", "text_key"]
    members = _assign_classes(docs, settings).filter("class_size > 1")
    is_canonical = "bool_or(doc_id <=> keeper.doc_id AND text_key = keeper.text_key)"
    key_counts = members.groupBy(*key_cols).agg(
        *aliased_columns(n_rows="count(*)", is_keeper=is_canonical)
    )
    duplicates = hint_shuffle_hash(
        materialize(key_counts.filter("n_rows > 1 OR NOT is_keeper"))
    )
    packed = pack_rows(docs, doc_id=col("doc_id").cast("long"), text_key=_text_hash())
    deduped = join_null_safe(packed, duplicates, key_cols, "left_anti")
    if not (canonical_duplicates := duplicates.filter("is_keeper")).isEmpty():
        deduped = deduped.union(
            join_null_safe(
                packed, canonical_duplicates, key_cols, "left_semi"
            ).dropDuplicates(key_cols)
        )
    return unpack_rows(deduped)


def _text_hash() -> Column:
    return unhex(md5(text_bytes())).alias("text_key")


@keeps_only_its_result
def _assign_classes(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), _text_hash(), text_bytes().alias("text")
    )
    sketches = materialize(_compute_sketches(texts, settings))
    agg_exprs = aliased_columns(
        doc_id="min(doc_id)",
        n_rows="count(*)",
        n_words="first(n_words)",
        signatures="first(signatures)",
    )
    nodes = materialize(
        sketches.groupBy("text_key")
        .agg(*agg_exprs)
        .withColumn("node", monotonically_increasing_id())
    )

    entries = nodes.select(
        "node", "n_words", posexplode("signatures").alias("place", "bucket")
    )
    leaders = (
        entries.groupBy("bucket")
        .agg(*aliased_columns(leader="min(node)", n_nodes="count(*)"))
        .filter("n_nodes > 1")
    )
    members = materialize(entries.join(materialize(leaders.drop("n_nodes")), "bucket"))
    leader_pairs = materialize(
        members.groupBy("node").agg(expr("mode(nullif(leader, node)) AS root"))
    )
    candidates = hint_shuffle_hash(nodes.join(leader_pairs, "node", "left_semi"))
    sequences = materialize(
        _build_word_sequences(
            join_null_safe(texts, candidates, ["doc_id", "text_key"])
        ).dropDuplicates(["node"])
    )
    # Use sort-merge joins: the other side grows with the corpus and may be skewed, so never broadcast or hash it.
    sequences = sequences.hint("merge")

    labels = resolve_roots(
        _filter_similar_pairs(leader_pairs.dropna(), sequences, settings.similarity)
    )
    blocks = _build_candidate_blocks(members, labels, settings.block_words)
    if not blocks.isEmpty():
        blocks_with_words = blocks.join(sequences, "node")
        labels = materialize(
            compose_labels(
                labels,
                connected_components(
                    _find_edges_by_tile(blocks_with_words, settings.similarity)
                ),
            )
        )

    labeled = relabel_nodes(
        nodes.select("text_key", "doc_id", "n_rows", "node"), "node", labels
    )
    canonical = "min(struct(doc_id IS NULL AS has_no_id, doc_id, text_key))"
    classes = (
        labeled.groupBy("node")
        .agg(*aliased_columns(keeper=canonical, class_size="sum(n_rows)"))
        .filter("class_size > 1")
    )
    text_classes = (
        labeled.select("text_key", "node")
        .join(materialize(classes), "node")
        .drop("node")
    )
    return with_columns(
        sketches.select("doc_id", "text_key").join(text_classes, "text_key", "left"),
        keeper="coalesce(keeper, struct(doc_id IS NULL AS has_no_id, doc_id, text_key))",
        class_size="coalesce(class_size, 1)",
    )


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    minhash_params = (
        settings.kmer_words,
        settings.kmers_per_signature,
        settings.n_signatures,
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words(chunk["text"])
            signatures = order_minhash_signatures(words, *minhash_params)
            signature_lists = to_list_array(
                signatures.ravel(), np.arange(len(signatures) + 1) * signatures.shape[1]
            )
            keys = {name: chunk[name] for name in ("doc_id", "text_key")}
            yield pa.record_batch(
                {**keys, "n_words": words.counts, "signatures": signature_lists}
            )

    return texts.mapInArrow(
        compute_signatures,
        "doc_id long, text_key binary, n_words long, signatures array<long>",
    )


def _build_word_sequences(texts: DataFrame) -> DataFrame:
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "words", pack_sequences(Words(chunk["text"]))
            )

    return texts.select("node", "text").mapInArrow(
        hash_words, "node long, words binary"
    )


def _filter_similar_pairs(
    pairs: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    """Return the (node, root) pairs whose texts meet the similarity threshold."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unpacked = unpack_sequences(
                pa.concat_arrays([batch["words"], batch["root_words"]])
            )
            indices = np.arange(batch.num_rows)
            yield batch.select(["node", "root"]).filter(
                are_similar(unpacked, indices, indices + len(indices), threshold)
            )

    pairs_with_words = pairs.join(sequences.toDF("root", "root_words"), "root").join(
        sequences, "node"
    )
    return pairs_with_words.mapInArrow(align_pairs, "node long, root long")


def _build_candidate_blocks(
    members: DataFrame, labels: DataFrame, block_words: int
) -> DataFrame:
    """Merge buckets that span multiple components into one pool per leader, and split each pool into blocks.

    ``pools`` lists all such buckets of a member by leader and signature positions. Members of the largest component
    need no comparison with each other, so they get separate blocks, numbered from ``minor_blocks``, unless the whole
    pool fits in one block.
    """
    weighted = with_columns(
        members, component="node", weight=f"n_words + {_MEMBER_WORDS}"
    )
    weighted = relabel_nodes(weighted, "component", labels)
    buckets = weighted.groupBy("bucket").agg(
        *aliased_columns(is_mixed="min(component) < max(component)")
    )
    candidates = weighted.join(
        materialize(buckets.filter("is_mixed").select("bucket")), "bucket"
    )
    pooled = candidates.groupBy("leader", "node", "component", "weight").agg(
        *aliased_columns(places="collect_list(place)")
    )
    pooled = materialize(
        with_columns(
            pooled,
            pools="collect_list(struct(leader, places)) OVER (PARTITION BY node)",
        )
    )
    component_weights = pooled.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    is_large = f"sum(weight) > {block_words}"
    layouts = component_weights.groupBy("leader").agg(
        *aliased_columns(
            major=f"if({is_large}, max_by(component, weight), NULL)",
            minor_blocks=f"ceil((sum(weight) - max(weight)) / {block_words})",
            major_blocks=f"if({is_large}, ceil(max(weight) / {block_words}), 0)",
        )
    )
    block_expr = "if(component = major, minor_blocks + pmod(hash(node), major_blocks), pmod(hash(node), minor_blocks))"
    return materialize(
        with_columns(pooled.join(materialize(layouts), "leader"), block=block_expr)
    )


def _find_edges_by_tile(members: DataFrame, threshold: float) -> DataFrame:
    """Find similarity edges per tile (one or two blocks of a pool). Each of a pool's candidate pairs is in exactly one."""
    blocks = members.groupBy("leader", "block", "minor_blocks", "major_blocks").agg(
        *aliased_columns(
            members="collect_list(struct(leader, block, component, pools, words))"
        )
    )
    paired_blocks = "explode(sequence(0, minor_blocks + if(block < minor_blocks, major_blocks, 0) - 1))"
    tiles = (
        with_columns(blocks, partner=paired_blocks)
        .groupBy("leader", least("block", "partner"), greatest("block", "partner"))
        .agg(*aliased_columns(members="flatten(collect_list(members))"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for tile in batch["members"]
                for edge in link_tile(tile.values, threshold)
            ]
            src_nodes, dst_nodes = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": src_nodes, "other": dst_nodes})

    return tiles.select("members").mapInArrow(find_edges, "node long, other long")
