"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing with variable bin size and cost (Crainic et al., 2011). Chunks
are placed longest first, each in the open sequence with the tightest fit. If none has space, a new
sequence is opened with the lowest cost per token among the lengths that fit the chunk. Finally,
each sequence is downsized to the cheapest length that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from marketloom.llm.batches import map_groups, map_texts
from marketloom.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA, join_on_row_key, with_row_key
from marketloom.llm.tokens import Tokenizer
from marketloom.scratch import saved

PLACEMENT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, copy bigint, token_start bigint, n_tokens bigint,"
    " sequence_id bigint, position bigint, capacity bigint"
)


def transformer_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    width: int = 4096,
    overhead: int = 64,
) -> dict[int, float]:
    """Estimate the training cost of each sequence length, in units of one token's dense-layer cost.

    Attention adds ``length / (12 * width)`` per token, and each sequence has a fixed overhead.
    """
    return {
        length: overhead + length * (1 + length / (12 * width)) for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence.

    Each document ends with an end token, which is the only token for null or empty text. A document
    is split only if it exceeds the maximum length, into chunks of that length plus a remainder.
    Chunks are hash-partitioned into shards that are packed independently, without shuffling text.
    Duplicate rows are packed as numbered copies, and IDs may be null. Ties are broken by ID, so the
    result is deterministic.

    Args:
        docs: Rows with ``doc_id`` and ``text``. Other columns are ignored.
        tokenizer: Tokenizer used to count tokens.
        costs: Cost of each allowed sequence length. Defaults to :func:`transformer_costs`.
        pieces_per_shard: Approximate number of chunks packed together in one task.

    Returns:
        One row per chunk with its document key (``doc_id``, ``text_hash``, ``copy``), token range
        (``token_start``, ``n_tokens``) and placement (``sequence_id``, ``position``, ``capacity``).
    """
    costs = transformer_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("There must be permitted lengths, all of them positive")

    def make_token_counter() -> Callable[[bytes], tuple]:
        encode = tokenizer.encoder()
        return lambda text: (len(encode(text)),)

    doc_lengths = map_texts(
        with_row_key(docs), make_token_counter, "length bigint", ROW_KEY
    )
    max_length = lit(max(costs))
    length = col("length")
    chunks = saved(
        doc_lengths.groupBy(*ROW_KEY, "length")
        .count()
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("token_start", explode(sequence(lit(0), length - 1, max_length)))
        .withColumn("n_tokens", least(length - col("token_start"), max_length))
        .drop("length", "count")
    )
    n_shards = max(math.ceil(chunks.count() / pieces_per_shard), 1)
    sharded = chunks.withColumn("shard", pmod(xxhash64(*chunks.columns), lit(n_shards)))
    return map_groups(
        sharded, "shard", partial(_pack_shard, costs=costs), PLACEMENT_SCHEMA, 1
    )


def build_token_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build token sequences from the placements :func:`pack_documents` returned for ``docs``.

    Returns:
        One row per ``sequence_id`` with its ``capacity``, its unpadded ``token_ids``, and the
        ``doc_ids`` and ``positions`` of its chunks, which can be used to build attention masks.
    """

    def make_encoder() -> Callable[[bytes], tuple]:
        encode = tokenizer.encoder()
        return lambda text: (encode(text),)

    unique_docs = with_row_key(docs).dropDuplicates(ROW_KEY)
    tokens = map_texts(unique_docs, make_encoder, "ids array<int>", ROW_KEY)
    token_ids = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    chunks = sort_array(
        collect_list(struct("position", "doc_id", token_ids.alias("ids")))
    )
    return (
        join_on_row_key(placements, tokens, "inner")
        .groupBy("sequence_id", "capacity")
        .agg(chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(pieces.ids) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.position AS positions",
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack items by best fit in input order, returning (bin ID, offset, bin capacity) for each."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_total_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins, loads, placements = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space, bin_id = next(
                length for length in by_unit_cost if length >= size
            ), len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(length for length in by_total_cost if length >= load) for load in loads
    ]
    return [(bin_id, position, capacities[bin_id]) for bin_id, position in placements]


def _pack_shard(shard: pa.RecordBatch, costs: Mapping[int, float]) -> pa.RecordBatch:
    tie_breakers = [(name, "ascending") for name in (*ROW_KEY, "copy", "token_start")]
    chunks = shard.drop_columns("shard").sort_by(
        [("n_tokens", "descending"), *tie_breakers]
    )
    bin_ids, positions, capacities = zip(
        *pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    first_sequence_id = shard["shard"][0].as_py() << 32
    return (
        chunks.append_column(
            "sequence_id", pa.array(first_sequence_id + bin_id for bin_id in bin_ids)
        )
        .append_column("position", pa.array(positions))
        .append_column("capacity", pa.array(capacities))
    )
