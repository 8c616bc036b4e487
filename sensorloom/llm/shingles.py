"""Convert documents to word shingle sets, deduplicate them and select candidates for a similarity join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from sensorloom.llm.batches import RollingHash, map_batches, split_words
from sensorloom.llm.text import deduplicate_by_id
from sensorloom.sources.scratch import Spool, spool, working_tables

SIGNATURE_WORDS = 4

# Fraction of a set's shingles added to its filter prefix, beyond the number that a similar set could lack.
_SCREEN_MARGIN = 0.1


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if they share at least `percent` of the union of their word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and percent must be above 50 and at most 100"
            )


def deduplicate_shingle_sets(
    documents: DataFrame, similarity: JaccardSimilarity, materialize: Spool
) -> tuple[DataFrame, DataFrame]:
    """Group documents with identical shingle sets, and materialise the sets that may be similar to another.

    Returns the members (`doc_id`, `n_shingles`, `set_id`), where `set_id` is the minimum `doc_id`
    with the same non-empty set, and the candidate sets (`set_id`, `size`, `shingles`, `signature`).
    """
    texts = deduplicate_by_id(documents)
    with working_tables(documents.sparkSession) as materialize_temp:
        schema = "n_shingles long, digest binary, sample array<long>, spare long"
        sketches = materialize_temp(
            map_batches(texts, partial(_compute_sketches, similarity), schema, "doc_id")
        )
        set_ids = sketches.filter(col("n_shingles") > 0).groupBy("digest")
        set_ids = materialize_temp(set_ids.agg(F.min("doc_id").alias("set_id")))
        members = spool(
            sketches.join(set_ids, "digest", "left").select(
                "doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id")
            )
        )
        distinct_sketches = sketches.join(
            set_ids.select(col("set_id").alias("doc_id")), "doc_id", "semi"
        )
        candidates = texts.join(
            materialize_temp(_filter_candidates(distinct_sketches)), "doc_id", "semi"
        )
        schema = "size long, shingles array<long>, signature array<long>"
        sets = map_batches(
            candidates,
            partial(_compute_sets_and_signatures, similarity),
            schema,
            "doc_id",
        )
        return members, materialize(sets.withColumnRenamed("doc_id", "set_id"))


def _filter_candidates(sketches: DataFrame) -> DataFrame:
    """Return the IDs of documents whose `sample` has at most `spare` shingles that appear in no other sample."""
    unshared = (
        sketches.select("doc_id", explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_sets"))
        .filter(col("n_sets") == 1)
        .select("doc_id", lit(-1).alias("spare"))
    )
    slack_by_doc = sketches.select("doc_id", "spare").union(unshared).groupBy("doc_id")
    return (
        slack_by_doc.agg(F.sum("spare").alias("spare"))
        .filter(col("spare") >= 0)
        .select("doc_id")
    )


def _compute_sketches(similarity: JaccardSimilarity, batch: pa.RecordBatch) -> dict:
    """Compute each set's size, digest and `sample`, the prefix of its sorted shingles used for filtering.

    A set shares at least `min_overlap` shingles with any similar set, so a prefix of length
    `size - min_overlap + margin` contains their first `margin` shared shingles. The prefixes of two similar
    sets therefore overlap by at least the smaller margin, and `spare` counts the rest of the prefix.
    """
    sets = _shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    min_overlap = -(-sizes * similarity.percent // 100)
    margin, min_margin = (
        (n * _SCREEN_MARGIN).astype(np.int64) + 1 for n in (sizes, min_overlap)
    )
    prefix_lengths = np.minimum(sizes - min_overlap + margin, sizes)
    return {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "sample": [shingles[:count] for shingles, count in zip(sets, prefix_lengths)],
        "spare": prefix_lengths - min_margin,
    }


def _compute_sets_and_signatures(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> dict:
    """Compute each shingle set and a bitmap `signature` in which every shingle toggles one bit.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    sets = _shingle_sets(batch["text"], similarity.shingle_words)
    n_bits = 64 * SIGNATURE_WORDS
    parities = (
        np.bincount(shingles % n_bits, minlength=n_bits) & 1 for shingles in sets
    )
    return {
        "size": [len(shingles) for shingles in sets],
        "shingles": sets,
        "signature": [np.packbits(parity).view(np.int64) for parity in parities],
    }


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit fingerprints.

    A fingerprint's top byte decreases with the shingle's length. Long shingles are rare, so a sorted set
    starts with its most selective shingles.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.fingerprints()[words.codes]
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(words.distinct).to_numpy()[words.codes])
    )
    lengths = np.minimum(byte_offsets[width:] - byte_offsets[:-width], 127)
    shingles = (RollingHash(hashes).windows(width) >> 8).view(np.int64) | -lengths << 56

    sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            text_hash = RollingHash(hashes[start:end]).windows(max(end - start, 1))
            sets.append((text_hash >> 1).view(np.int64))
    return sets
