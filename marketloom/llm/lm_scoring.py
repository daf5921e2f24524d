"""Score texts with a context-tree language model and a unigram baseline.

Both models grow with the corpus, so neither is broadcast or collected. Instead, the corpus is split
into *blocks*. Each block emits its distinct tokens and n-grams with their training counts. Spark
aggregates these into the models, then joins only the entries each block needs back to that block.
"""

import math
from collections.abc import Iterable
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.llm import context_tree
from marketloom.llm.batches import (
    Batches,
    to_utf8_bytes,
    concat_ranges,
    slice_text_batches,
)
from marketloom.partitioning import with_shuffle_hint, repartition_by_keys
from marketloom.scratch import saved

# This byte never occurs in a word. It is each text's final token and byte, and also pads the
# context of its first byte.
END_MARKER = b"\n"

# A block has three row types: compressed text slices, token counts and n-gram counts.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "held_out": pa.list_(pa.bool_()),
        "lines": pa.binary(),
        "token": pa.binary(),
        "gram": pa.int64(),
        "count": pa.int64(),
    }
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double,"
    " n_bytes bigint, score double"
)


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, slices_per_block: int = 48
) -> DataFrame:
    """Train on the documents that are not held out, then score every document.

    ASCII letters are lowercased, the text is tokenized on ASCII whitespace, and an end marker is
    appended. The context tree models the bytes of the words, single spaces and the end marker.

    Null text is treated as empty and has only the end marker. Each row counts separately in
    training and scoring, including duplicates and rows with null IDs. Without training data, each
    byte costs eight bits.

    Args:
        docs: Rows with ``doc_id`` and ``text``. Other columns are used only by ``held_out``.
        held_out: Whether to exclude a row from training. Null is treated as false.
        depth: Context length in bytes.
        slices_per_block: Approximate megabytes of text that share one lookup table in a task.

    Returns:
        One row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
        in training), ``train_tokens``, ``base_score`` (log10 probability under the unigram model
        with add-half smoothing), ``score`` (log10 probability under the context tree), ``n_bytes``
        (bytes scored) and ``bits_per_byte``.
    """
    if not 0 <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(f"The depth must be between 0 and {context_tree.MAX_DEPTH}")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        held_out.eqNullSafe(True).alias("held_out"),
    )
    build_blocks = partial(
        _build_blocks, depth=depth, slices_per_block=slices_per_block
    )
    blocks = saved(texts.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA)))
    tokens = blocks.dropna(subset="token")
    ngrams = blocks.dropna(subset="gram")

    total_count = F.sum("count").alias("count")
    vocabulary = saved(tokens.where("count > 0").groupBy("token").agg(total_count))
    vocab_size, n_train_tokens = vocabulary.agg(
        count("*"), zeroifnull(F.sum("count"))
    ).first()
    model = saved(
        context_tree.compute_ngram_probabilities(
            ngrams.groupBy("gram").agg(total_count), depth
        )
    )

    known_tokens = tokens.select("block", "token").join(
        with_shuffle_hint(vocabulary), "token"
    )
    ngram_probs = ngrams.select("block", "gram").join(with_shuffle_hint(model), "gram")
    model_entries = repartition_by_keys(
        known_tokens.unionByName(ngram_probs, allowMissingColumns=True), "block"
    )
    slices = blocks.dropna(subset="lines").selectExpr(
        "block AS id", "doc_ids", "held_out", "lines"
    )

    def score_block(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        return _score_block(block, block_entries, depth)

    cogrouped = (
        repartition_by_keys(slices, "id")
        .groupBy("id")
        .cogroup(model_entries.groupBy("block"))
    )
    log_total = math.log10(n_train_tokens + 0.5 * (vocab_size + 1))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        "score",
        "n_bytes",
        (-col("score") * math.log2(10) / col("n_bytes")).alias("bits_per_byte"),
    )


def _build_blocks(batches: Batches, depth: int, slices_per_block: int) -> Batches:
    indexed_slices = enumerate(slice_text_batches(batches))
    for block_index, block_slices in groupby(
        indexed_slices, key=lambda pair: pair[0] // slices_per_block
    ):
        block_id = TaskContext.get().partitionId() << 32 | block_index
        for rows in _build_block_rows((batch for _, batch in block_slices), depth):
            arrays = {
                "block": np.full(len(rows), block_id),
                **dict(zip(rows.schema.names, rows)),
            }
            columns = [
                arrays.get(field.name, pa.nulls(len(rows), field.type))
                for field in _BLOCK_SCHEMA
            ]
            yield pa.record_batch(columns, schema=_BLOCK_SCHEMA)


def _build_block_rows(slices: Iterable[pa.RecordBatch], depth: int) -> Batches:
    count_tables = {
        name: _BLOCK_SCHEMA.empty_table().select([name, "count"])
        for name in ("token", "gram")
    }
    for batch in slices:
        lines = [
            b" ".join(text.lower().split()) for text in to_utf8_bytes(batch["text"])
        ]
        weights = 1 - batch["held_out"].cast(pa.int64()).to_numpy()
        for name, (values, sizes) in (
            ("token", _tokenize_lines(lines)),
            ("gram", _extract_line_ngrams(lines, depth)),
        ):
            batch_counts = pa.table({name: values, "count": weights.repeat(sizes)})
            rows = pa.concat_tables([count_tables[name], batch_counts])
            totals = rows.group_by(name, use_threads=False).aggregate(
                [("count", "sum")]
            )
            count_tables[name] = totals.rename_columns({"count_sum": "count"})
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "held_out": pa.ListArray.from_arrays(
                    [0, len(batch)], batch["held_out"]
                ),
                "lines": [zstandard.compress(END_MARKER.join(lines))],
            }
        )
    for count_table in count_tables.values():
        yield from count_table.to_batches(max_chunksize=2**16)


def _tokenize_lines(lines: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count per line."""
    terminated_lines = pa.array(
        [line + b" " + END_MARKER if line else END_MARKER for line in lines],
        pa.binary(),
    )
    tokens = pc.split_pattern(terminated_lines, b" ")
    return tokens.flatten(), tokens.value_lengths().to_numpy().astype(np.int64)


def _extract_line_ngrams(
    lines: list[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-grams and the n-gram count per line."""
    sizes = np.fromiter(map(len, lines), np.int64) + 1
    ngrams = context_tree.extract_ngrams(
        b"".join(END_MARKER * depth + line + END_MARKER for line in lines), depth
    )
    padding = concat_ranges(
        np.cumsum(sizes + depth)[:-1] - depth, np.full(len(lines) - 1, depth)
    )
    return np.delete(ngrams, padding), sizes


def _score_block(slices: pa.Table, model_entries: pa.Table, depth: int) -> pa.Table:
    known_tokens = model_entries.select(["token", "count"]).drop_null()
    ngram_probs = model_entries.select(["gram", "log10_p"]).drop_null()
    token_counts = np.append(known_tokens["count"].to_numpy(), 0)
    ngram_index = pd.Index(ngram_probs["gram"].to_numpy())
    log10_p = ngram_probs["log10_p"].to_numpy()

    scores = []
    for doc_ids, held_out, compressed in zip(
        slices["doc_ids"], slices["held_out"], slices["lines"]
    ):
        lines = zstandard.decompress(compressed.as_py()).split(END_MARKER)
        (tokens, n_tokens), (ngrams, n_bytes) = _tokenize_lines(
            lines
        ), _extract_line_ngrams(lines, depth)
        counts = token_counts[
            pc.index_in(tokens, known_tokens["token"]).fill_null(-1).to_numpy()
        ]
        columns = {
            "doc_id": doc_ids.values,
            "held_out": held_out.values,
            "n_tokens": n_tokens,
            "n_known": _segment_sums(np.sign(counts), n_tokens),
            "log_counts": _segment_sums(np.log10(counts + 0.5), n_tokens),
            "n_bytes": n_bytes,
            "score": _segment_sums(log10_p[ngram_index.get_indexer(ngrams)], n_bytes),
        }
        scores.append(pa.record_batch(columns))
    return pa.Table.from_batches(scores)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)
