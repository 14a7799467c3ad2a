"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into one representative.
2. Compute PartEnum signatures for the representatives and keep only the shared ones.
3. Prune each document's redundant signatures, most frequent first, to discard shared boilerplate.
4. Group the remaining candidates into size-limited blocks, keyed by the smallest document id that
   shares one of their signatures.
5. Compare blocks that share a signature in size-limited tiles, so each pair is verified once.

No step truncates or samples the data. Shingles are compared by their 64-bit hashes.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
produces a single shingle of all its words. Null or blank texts have no shingles and match nothing.
Texts of any length are processed in full. Rows are deduplicated by ``doc_id``; if their texts
differ, one is chosen deterministically by hash. Rows with a null id are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slottrace.llm.arrays import RaggedArray, hash_ngrams
from slottrace.llm.frames import prepare_lookup, materialize_lookup, materialize
from slottrace.llm.links import classes, compare_tiles, intersection_sizes
from slottrace.llm.signatures import compute_signatures
from slottrace.llm.words import (
    map_text_batches,
    sanitize_utf8,
    iter_text_batches,
    tokenize_whitespace,
)

BLOCK_SHINGLES = 2**18

# Minimum weight of a document in shingles, which also limits the number of documents per block.
_MIN_WEIGHT = 512


def find_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id``
    is the smallest id in the document's connected component, including its own. ``block_shingles``
    limits memory use per task and has no effect on the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"),
        "text",
        F.xxhash64("text").alias("text_hash"),
    )
    members = _group_identical_sets(texts, shingle_words)
    duplicate_ids = members.where(F.col("id") != F.col("representative")).select("id")
    shared_signatures = _find_shared_signatures(
        texts.join(prepare_lookup(duplicate_ids), "id", "anti"),
        shingle_words,
        min_similarity,
    )
    signatures = _prune_signatures(shared_signatures)
    blocks = _assign_blocks(signatures, members, block_shingles)
    shingles = map_text_batches(
        lambda text_batch: build_shingle_sets(text_batch, shingle_words).to_arrow(),
        "array<long>",
        "text",
    )
    tiles = (
        texts.join(blocks, ["id", "text_hash"])
        .select("id", "copies", "block", shingles.alias("shingles"))
        .join(
            materialize_lookup(
                _assign_tiles(signatures.join(blocks, "id"), block_shingles)
            ),
            "block",
        )
    )
    tile_results = compare_tiles(
        tiles, ["host", "tile"], partial(_meets_jaccard_threshold, min_similarity)
    )
    return classes(members, tile_results).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, plus all rows with a null id.

    When several rows share an id, keep one whose text was used in the comparison.
    """
    components = find_similar_documents(documents, shingle_words, threshold)
    near_duplicate_ids = components.where(
        F.col("doc_id") != F.col("component_id")
    ).select("doc_id")
    canonical_docs = documents.join(
        materialize_lookup(near_duplicate_ids), "doc_id", "anti"
    ).to(documents.schema)
    rows_per_id = documents.groupBy("doc_id").count()
    non_unique_ids = materialize_lookup(
        rows_per_id.where(F.col("count") > 1).select("doc_id")
    )
    if non_unique_ids.isEmpty():
        return canonical_docs
    deduplicated = (
        canonical_docs.join(non_unique_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.xxhash64("text")).alias("row"))
        .select("row.*")
    )
    return (
        canonical_docs.join(non_unique_ids, "doc_id", "anti")
        .unionByName(deduplicated)
        .to(documents.schema)
    )


def build_shingle_sets(texts: pa.StringArray, shingle_words: int) -> RaggedArray:
    """Return the sorted hashes of each text's distinct shingles."""
    return hash_ngrams(
        tokenize_whitespace(pc.ascii_lower(texts)).hashes(), shingle_words
    ).distinct()


def _group_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Group documents by shingle set and return each one's ``n_shingles``, group
    ``representative`` and group size (``copies``)."""

    def compute_fingerprints(text_batch: pa.StringArray) -> pa.Array:
        shingle_sets = build_shingle_sets(text_batch, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets[row].tobytes())
            for row in range(len(shingle_sets))
        ]
        columns = [pa.array(digests, pa.binary()), pa.array(shingle_sets.lengths)]
        return pa.StructArray.from_arrays(columns, ["digest", "n_shingles"])

    fingerprint_col = map_text_batches(
        compute_fingerprints, "digest binary, n_shingles long", "text"
    )
    fingerprints = materialize(
        texts.select(
            "id", F.struct("text_hash", fingerprint_col.alias("set")).alias("text")
        )
        .groupBy("id")
        .agg(F.min("text").alias("text"))
        .select("id", "text.text_hash", "text.set.*")
    )
    duplicate_groups = (
        fingerprints.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    return materialize(
        fingerprints.join(
            materialize_lookup(duplicate_groups), "digest", "left"
        ).select(
            "id",
            "text_hash",
            "n_shingles",
            F.coalesce("first", "id").alias("representative"),
            F.coalesce("holders", F.lit(1)).alias("copies"),
        )
    )


def _find_shared_signatures(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``id``, ``signature`` and ``spare`` for signatures that occur more than once.

    A signature that repeats within a batch is already known to be shared. Its first and last
    occurrences stay unsalted so they can match occurrences in other batches. The rest are salted
    to spread hot signatures across tasks and avoid skew.
    """

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, text_batch in iter_text_batches(batch["text"]):
                signatures = compute_signatures(
                    build_shingle_sets(text_batch, shingle_words), threshold
                )
                ids = batch["id"].to_numpy()[offset + signatures.row]
                values = pd.Index(signatures.value)
                needs_salt = values.duplicated("first") & values.duplicated("last")
                salt = pa.array(ids, mask=~needs_salt)
                yield pa.record_batch(
                    {
                        "signature": signatures.value,
                        "id": ids,
                        "spare": signatures.spare,
                        "salt": salt,
                    }
                )

    return materialize(
        texts.select("id", sanitize_utf8("text").alias("text"))
        .mapInArrow(emit_signatures, "signature long, id long, spare long, salt long")
        .withColumn(
            "holders", F.count("*").over(Window.partitionBy("signature", "salt"))
        )
        .where((F.col("holders") > 1) | F.col("salt").isNotNull())
        .select("id", "signature", "spare")
    )


def _prune_signatures(shared_signatures: DataFrame) -> DataFrame:
    """Return each document's required signatures, with the smallest id sharing each as ``first``."""
    signature_stats = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("id").alias("first")
    )
    frequency_window = Window.partitionBy(
        "id", F.col("signature").bitwiseAND(1)
    ).orderBy(F.desc("holders"), "signature")
    return materialize(
        shared_signatures.join(materialize(signature_stats).hint("merge"), "signature")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") > F.col("spare"))
        .select("id", "signature", "first")
    )


def _assign_blocks(
    signatures: DataFrame, members: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each candidate to a ``block`` and add that block's ``weight`` in shingles."""
    anchors = signatures.groupBy("id").agg(F.min("first").alias("anchor"))
    candidates = materialize(anchors.join(members.hint("merge"), "id"))
    anchor_weights = candidates.groupBy("anchor").agg(
        F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))).alias("total")
    )
    num_blocks = F.ceil(F.col("total") / block_shingles)
    return materialize_lookup(
        candidates.join(materialize_lookup(anchor_weights), "anchor").select(
            "id",
            "text_hash",
            "copies",
            F.xxhash64("anchor", F.pmod(F.xxhash64("id"), num_blocks)).alias("block"),
            F.ceil(F.col("total") / num_blocks).alias("weight"),
        )
    )


def _assign_tiles(block_signatures: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each ``block`` to the ``left`` or ``right`` side of tiles keyed by ``host`` and ``tile``.

    For each pair of blocks that share a signature, the larger is the left side (``host``) and the
    smaller is the right side (``guest``). Each block is also paired with itself. Right-side blocks
    are packed into tiles to avoid replicating the left block once for every small right block.
    """
    distinct_signatures = block_signatures.select(
        "signature", "weight", "block"
    ).distinct()
    left_blocks = distinct_signatures.toDF("signature", "host_weight", "host")
    right_blocks = distinct_signatures.toDF("signature", "guest_weight", "guest")
    cumulative_weight = F.sum("guest_weight").over(
        Window.partitionBy("host").orderBy("guest")
    )
    return (
        left_blocks.join(right_blocks.hint("merge"), "signature")
        .where(F.array("host_weight", "host") >= F.array("guest_weight", "guest"))
        .select("host", "guest", "guest_weight")
        .distinct()
        .withColumn(
            "tile",
            F.floor((cumulative_weight - F.col("guest_weight")) / block_shingles),
        )
        .withColumn("block", F.explode(F.array("host", "guest")))
        .groupBy("host", "tile", "block")
        .agg(F.bool_or(F.col("block") == F.col("guest")).alias("right"))
        .withColumn("left", F.col("block") == F.col("host"))
    )


def _meets_jaccard_threshold(
    threshold: Fraction, left: pa.Table, right: pa.Table
) -> np.ndarray:
    left_sets = RaggedArray.from_arrow(left["shingles"])
    right_sets = RaggedArray.from_arrow(right["shingles"])
    intersection = intersection_sizes(left_sets, right_sets)
    union = left_sets.lengths[:, None] + right_sets.lengths - intersection
    return intersection * threshold.denominator >= union * threshold.numerator
