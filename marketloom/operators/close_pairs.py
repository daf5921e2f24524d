"""Find highly correlated symbol pairs with locality-sensitive hashing (LSH), avoiding a cross join.

Two return vectors fall on the same side of a random hyperplane with a probability that depends
only on their correlation (Charikar, 2002). Each hyperplane gives one hash bit, and symbols are
bucketed by a few bits in each of many bands. Pairs that share a bucket are filtered by the Hamming
distance between short sketches of additional bits. Returns are joined and correlated only for the
remaining candidates.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    lit,
    posexplode,
)

from marketloom.functions import matrices
from marketloom.operators.blocks import replicate_to_tiles
from marketloom.partitioning import with_shuffle_hint, repartition_by_keys
from marketloom.scratch import checkpoint
from marketloom.settings import vectors_per_task

SKETCH_WORDS = 4

# Target symbols per bucket, and the assumed fraction of hash bits on which unrelated symbols agree.
# A more correlated market increases run time but does not reduce recall.
_BUCKET_SYMBOLS = 32
_BACKGROUND_AGREEMENT = 0.56


def find_correlated_pairs(
    vectors: DataFrame, threshold: float = 0.85, miss_rate: float = 0.005, seed: int = 0
) -> DataFrame:
    """Find pairs with a correlation of at least ``threshold`` and return their exact correlation.

    Args:
        vectors: One row per ``window_end`` and ``symbol``, with the window's ``returns``.
        threshold: Minimum correlation to report, strictly between 0 and 1.
        miss_rate: False negative rate at the threshold. It is lower for more correlated pairs.
        seed: Random seed for the hyperplanes, which makes the result reproducible.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vectors = checkpoint(vectors.select("window_end", "symbol", "returns"))
    match_prob = 1 - math.acos(threshold) / math.pi
    n_buckets = max(vectors.count() / _BUCKET_SYMBOLS, 2)
    band_bits = math.ceil(math.log(n_buckets, 1 / _BACKGROUND_AGREEMENT))
    n_bands = math.ceil(
        math.log(0.9 * miss_rate) / math.log1p(-(match_prob**band_bits))
    )

    sketch_bits = 64 * SKETCH_WORDS
    hamming_distribution = NormalDist(
        sketch_bits * (1 - match_prob),
        math.sqrt(sketch_bits * match_prob * (1 - match_prob)),
    )
    candidates = _find_candidate_pairs(
        _compute_signatures(vectors, band_bits, n_bands, seed),
        hamming_distribution.inv_cdf(1 - 0.1 * miss_rate),
    )
    for side in "ab":
        side_df = vectors.toDF("window_end", f"symbol_{side}", f"returns_{side}")
        candidates = candidates.join(
            with_shuffle_hint(side_df), ["window_end", f"symbol_{side}"]
        )

    # Marked non-deterministic only to keep Spark from evaluating it again for the filter.
    correlation = arrow_udf(_correlation, "double").asNondeterministic()(
        "returns_a", "returns_b"
    )
    return (
        candidates.withColumn("correlation", correlation)
        .filter(col("correlation") >= threshold)
        .select("window_end", "symbol_a", "symbol_b", "correlation")
    )


def _compute_signatures(
    vectors: DataFrame, band_bits: int, n_bands: int, seed: int
) -> DataFrame:
    """Compute each symbol's ``sketch`` and its LSH ``buckets``, one per band."""

    def simhash(
        returns: np.ndarray, rng: np.random.Generator, count: int, n_bits: int
    ) -> pa.Array:
        signs = (
            returns @ rng.standard_normal((returns.shape[1], n_bits)) > 0
            for _ in range(count)
        )
        packed = np.column_stack([bits @ (1 << np.arange(n_bits)) for bits in signs])
        return matrices.to_list_array(pa.array(packed.ravel()), len(returns))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rng = np.random.default_rng(seed)
            returns = matrices.centre_returns(matrices.to_matrix(batch["returns"]))
            yield (
                batch.drop_columns("returns")
                .append_column("sketch", simhash(returns, rng, SKETCH_WORDS, 64))
                .append_column("buckets", simhash(returns, rng, n_bands, band_bits))
            )

    schema = (
        "window_end date, symbol string, sketch array<bigint>, buckets array<bigint>"
    )
    return vectors.mapInArrow(hash_batches, schema)


def _find_candidate_pairs(
    signatures: DataFrame, max_hamming_distance: float
) -> DataFrame:
    """Find pairs that share a bucket and have similar sketches. Oversized buckets are tiled."""
    bucket_key = ["bucket", "band", "window_end"]
    entries = signatures.select(
        "window_end", "symbol", "sketch", posexplode("buckets").alias("band", "bucket")
    )
    n_blocks = ceil(F.count("*") / vectors_per_task(signatures.sparkSession))
    oversized = (
        entries.groupBy(*bucket_key)
        .agg(n_blocks.alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    tiled = replicate_to_tiles(
        entries.join(oversized, bucket_key, "left"), coalesce("n_blocks", lit(1))
    )
    tiles = repartition_by_keys(tiled, *bucket_key, "tile")

    hamming_distance = sum(
        bit_count(col("a.sketch")[word].bitwiseXOR(col("b.sketch")[word]))
        for word in range(SKETCH_WORDS)
    )
    return (
        tiles.alias("a")
        .join(with_shuffle_hint(tiles).alias("b"), [*bucket_key, "tile"])
        .filter(hamming_distance <= max_hamming_distance)
        .filter("a.partner = b.block AND a.symbol < b.symbol")
        .select("window_end", "a.symbol", "b.symbol")
        .toDF("window_end", "symbol_a", "symbol_b")
        .distinct()
    )


def _correlation(left: pa.Array, right: pa.Array) -> pa.Array:
    a, b = (
        matrices.normalise_rows(matrices.centre_returns(matrices.to_matrix(x)))
        for x in (left, right)
    )
    return pa.array(np.einsum("ij,ij->i", a, b).clip(-1, 1))
