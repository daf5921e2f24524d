"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay-code buckets."""

from collections.abc import Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from marketloom.llm import golay
from marketloom.llm.batches import Batches, find_skewed_keys, map_groups, map_texts
from marketloom.llm.components import find_component_roots
from marketloom.llm.corpus import ROW_KEY, with_row_key, text_hash
from marketloom.partitioning import broadcast_if_small, repartition_by_keys
from marketloom.scratch import saved

HASH_SEED = 42
SHINGLES_PER_VOTE = 2**15
FINGERPRINTS_PER_CALL = 2048
KEYS_PER_CALL = 8192


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components by the Hamming distance of their fingerprints.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. Each shingle is hashed with XXH64,
    and a fingerprint bit is set if it is set in over half of the hashes, so a tie gives zero. A
    text shorter than a shingle counts as one shingle. A null or wordless text has fingerprint zero
    and is matched like any other. Duplicate rows are all returned. A group's ``component_id`` is
    null only if all of its ids are null.

    Args:
        docs: Rows with ``doc_id`` and ``text``; other columns are ignored.
        shingle_words: Words per shingle.
        max_distance: Maximum Hamming distance between linked fingerprints, up to four.

    Returns:
        One row per input row, with ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
        ``component_id``, the smallest id in its group.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = _assign_groups(fingerprints, max_distance)
    representative_lookup = saved(
        members.join(_select_representatives(members), "root").select(
            "fingerprint", "leader"
        )
    )
    return fingerprints.join(representative_lookup, "fingerprint").select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    columns: Sequence[str],
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``columns`` for exactly one row per group from :func:`find_near_duplicate_groups`.

    Keeps the row with the smallest id, nulls last. Ties are broken by the text hash and then by
    ``columns``. Identical rows are deduplicated.
    """
    representatives = _select_representatives(
        _assign_groups(_fingerprint_documents(docs, shingle_words), max_distance)
    ).select("leader")
    rows = docs.select(
        _row_sort_key(text_hash()).alias("leader"), struct(*columns).alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy("row"))
    ranked = rows.join(representatives, "leader", "left_semi").withColumn(
        "place", row_number
    )
    return ranked.filter("place = 1").select("row.*")


def build_fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 4, bucket_rows: int = 1024
) -> DataFrame:
    """Build edges (``node``, ``other``) with the same connected components as all matching pairs.

    Fingerprints that share a fuzzy key go to one task, which verifies their distances and emits
    only a spanning forest. A bucket larger than ``bucket_rows`` is salted into tiles of about that
    size, and every pair of tiles is compared in some task, so no match is missed.

    Args:
        fingerprints: Distinct values of ``fingerprint``.
        max_distance: Maximum Hamming distance of a matching pair.
        bucket_rows: Row count above which a bucket is split.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"The keys find pairs up to {golay.MAX_DISTANCE} bits apart")
    keys = repartition_by_keys(
        fingerprints.select("fingerprint"), "fingerprint"
    ).mapInArrow(
        partial(_generate_bucket_keys, table=golay.build_error_table()),
        "bucket bigint, fingerprint bigint",
    )
    skewed_buckets = broadcast_if_small(find_skewed_keys(keys, "bucket", bucket_rows))
    n_tiles = coalesce(ceil(col("count") / bucket_rows), lit(1))
    tile = pmod(xxhash64("fingerprint"), n_tiles)
    partner_tile = col("partner")
    salted_bucket = xxhash64(
        "bucket", least(tile, partner_tile), greatest(tile, partner_tile)
    )
    salted_keys = (
        keys.join(skewed_buckets, "bucket", "left")
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn("bucket", when(n_tiles > 1, salted_bucket).otherwise(col("bucket")))
        .select("bucket", "fingerprint")
    )
    kernel = partial(_find_spanning_links, max_distance=max_distance)
    return map_groups(
        salted_keys, "bucket", kernel, "node bigint, other bigint", KEYS_PER_CALL
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash_fn = partial(_compute_simhash, shingle_words=shingle_words)
    return saved(
        map_texts(with_row_key(docs), lambda: simhash_fn, "fingerprint bigint", ROW_KEY)
    )


def _compute_simhash(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (np.packbits(2 * bit_counts > len(hashes)).view("<i8").item(),)


def _row_sort_key(hashed_text: Column) -> Column:
    """Pack the row key into a struct that sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(
        isnull("doc_id").alias("unnamed"), doc_id, hashed_text.alias("text_hash")
    )


def _assign_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its smallest row key (``first``) and group ``root``."""
    sort_key = _row_sort_key(col("text_hash"))
    first_rows = saved(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(build_fingerprint_links(first_rows, max_distance))
    return first_rows.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    """Return one row per group of any size, with its ``root`` and smallest row key (``leader``)."""
    return saved(members.groupBy("root").agg(F.min("first").alias("leader")))


def _generate_bucket_keys(batches: Batches, table: np.ndarray) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), FINGERPRINTS_PER_CALL):
            fingerprints = batch["fingerprint"].to_numpy()[
                start : start + FINGERPRINTS_PER_CALL
            ]
            keys, row_indices = golay.compute_fuzzy_keys(fingerprints, table)
            yield pa.record_batch(
                {"bucket": keys, "fingerprint": fingerprints[row_indices]}
            )


def _find_spanning_links(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare fingerprints within each bucket and link each to the smallest in its component."""
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    distinct, codes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    rows = np.flatnonzero(buckets[1:] == buckets[:-1])
    offset = 1
    while len(rows):
        distances = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        )
        matches = rows[distances <= max_distance]
        roots = _union_pairs(roots, codes[matches], codes[matches + offset])
        offset += 1
        rows = rows[rows + offset < len(buckets)]
        rows = rows[buckets[rows] == buckets[rows + offset]]
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"node": distinct[has_parent], "other": distinct[roots[has_parent]]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets in a union-find forest and return the updated roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
