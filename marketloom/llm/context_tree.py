"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on Spark DataFrames.

Each byte is encoded as eight binary decisions, most significant bit first. Each decision is
identified by its bit prefix and has its own tree, whose nodes are the contexts of 0 to ``depth``
preceding bytes. A node's weighted probability is half the Krichevsky-Trofimov (KT) probability of
its observed bits, plus half the product of its children's weighted probabilities. Predictions mix
the estimates along the context path using the resulting posterior weights. Counts come from the
training set and are not updated.

A *gram* is an n-gram that packs a context and the next byte into one integer: the nearest context
byte is the most significant, the farthest is second lowest, and the predicted byte is the lowest.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, shiftleft, shiftright

from marketloom.llm.batches import map_groups
from marketloom.scratch import saved

MAX_DEPTH = 6
BITS = range(8)

# A two-level subtree holds at most 256 * 256 n-grams, which bounds the group size.
LEVELS_PER_PASS = 2
NGRAMS_PER_CALL = 16384


def extract_ngrams(data: bytes, depth: int) -> np.ndarray:
    """Return the packed n-gram for each byte with at least ``depth`` preceding bytes."""
    windows = np.ndarray(len(data) - depth, "<i8", data + bytes(8), strides=1)
    ngrams = windows & (256**depth - 1)
    ngrams <<= 8
    ngrams |= np.frombuffer(data, np.uint8, offset=depth)
    return ngrams


def compute_ngram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Compute ``log10_p``, the log probability of each n-gram's predicted byte given its context.

    Args:
        counts: One row per ``gram`` with its training ``count``. N-grams that are only needed for
            scoring have a count of zero.
        depth: The number of context bytes in an n-gram.
    """
    leaves = counts.select(
        "gram", "count", *(lit(0.0).alias(f"evidence{bit}") for bit in BITS)
    )
    log10_p = sum(log10(f"mixed{bit}") for bit in BITS)
    return _mix_context_estimates(leaves, depth, at_leaves=True).select(
        "gram", log10_p.alias("log10_p")
    )


def _mix_context_estimates(ngrams: DataFrame, depth: int, at_leaves: bool) -> DataFrame:
    """Compute the ``mixed`` estimate over all contexts up to ``depth`` for each n-gram and bit.

    ``rest`` is the residual weight left for deeper contexts. Counts and evidence are aggregated
    bottom-up, and the mixture is completed top-down as the recursion unwinds.
    """
    levels = min(LEVELS_PER_PASS, depth + 1)
    kernel = partial(_weight_subtrees, levels=levels, at_leaves=at_leaves)
    fields = (
        f"{name}{bit} double" for name in ("evidence", "mixed", "rest") for bit in BITS
    )
    schema = ", ".join(["gram bigint", "count bigint", *fields])
    subtrees = ngrams.withColumn("subtree", shiftright("gram", 8 * levels))
    weighted = saved(map_groups(subtrees, "subtree", kernel, schema, NGRAMS_PER_CALL))
    if levels > depth:
        return weighted

    children = weighted.withColumn("parent", _truncate_context(col("gram"), levels))
    sums = (
        F.sum(name).alias(name)
        for name in ("count", *(f"evidence{bit}" for bit in BITS))
    )
    parents = children.groupBy(col("parent").alias("gram")).agg(*sums)
    parent_estimates = _mix_context_estimates(
        parents, depth - levels, at_leaves=False
    ).selectExpr(
        "gram AS parent",
        *(
            f"{name}{bit} AS top_{name}{bit}"
            for name in ("mixed", "rest")
            for bit in BITS
        ),
    )
    return children.join(parent_estimates, "parent").selectExpr(
        "gram",
        *(f"top_mixed{bit} + top_rest{bit} * mixed{bit} AS mixed{bit}" for bit in BITS),
        *(f"top_rest{bit} * rest{bit} AS rest{bit}" for bit in BITS),
    )


def _truncate_context(ngram: Column, n_bytes: int) -> Column:
    """Drop the ``n_bytes`` farthest context bytes from a packed n-gram."""
    return shiftleft(shiftright(ngram, 8 * (n_bytes + 1)), 8).bitwiseOR(
        ngram.bitwiseAND(255)
    )


def _weight_subtrees(
    batch: pa.RecordBatch, levels: int, at_leaves: bool
) -> pa.RecordBatch:
    """Apply context-tree weighting to the deepest ``levels`` levels of complete subtrees.

    Each node passes its log weighted probability to its parent as the ``evidence`` of just one of
    its n-grams, so summing over n-grams multiplies the children's probabilities.
    """
    ngrams = batch["gram"].to_numpy()[:, None]
    counts = batch["count"].to_numpy().repeat(8)
    bit_prefixes = (ngrams & 255 | 256) >> (7 - np.array(BITS))
    decisions = bit_prefixes >> 1
    bits = (bit_prefixes & 1).ravel()
    evidence = np.column_stack([batch[f"evidence{bit}"] for bit in BITS]).ravel()
    mixed = np.zeros(len(bits))
    residual_weight = np.ones(len(bits))

    for level in range(levels):
        node_keys = (ngrams >> 8 * (level + 1) << 8 | decisions).ravel()
        _, first_indices, nodes = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        bit_counts = np.bincount(
            2 * nodes + bits, counts, 2 * len(first_indices)
        ).reshape(-1, 2)
        log_kt = _log_kt(bit_counts)
        if at_leaves and level == 0:
            log_weighted, posterior = log_kt, 1.0
        else:
            log_total = np.logaddexp(log_kt, np.bincount(nodes, evidence))
            log_weighted = log_total - math.log(2)
            posterior = np.exp(log_kt - log_total)[nodes]
        estimate = (bit_counts[nodes, bits] + 0.5) / (bit_counts.sum(axis=1)[nodes] + 1)
        mixed = posterior * estimate + (1 - posterior) * mixed
        residual_weight = (1 - posterior) * residual_weight
        evidence = np.zeros(len(bits))
        evidence[first_indices] = log_weighted

    outputs = {"evidence": evidence, "mixed": mixed, "rest": residual_weight}
    columns = {
        f"{name}{bit}": values[bit::8]
        for name, values in outputs.items()
        for bit in BITS
    }
    return pa.record_batch({"gram": batch["gram"], "count": batch["count"], **columns})


def _log_kt(bit_counts: np.ndarray) -> np.ndarray:
    """Compute the log Krichevsky-Trofimov probability from counts of zeros and ones."""
    log_numerator = _log_gamma(bit_counts + 0.5).sum(axis=1)
    return log_numerator - _log_gamma(bit_counts.sum(axis=1) + 1) - 2 * math.lgamma(0.5)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float)[inverse].reshape(values.shape)
