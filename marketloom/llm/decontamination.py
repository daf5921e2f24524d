"""Benchmark contamination detection using an Aho-Corasick automaton."""

import math
import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import cycle, repeat
from string import ascii_letters

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
    zeroifnull,
)

from marketloom.llm.anchors import SPANS_TYPE, merge_spans
from marketloom.llm.batches import map_texts
from marketloom.scratch import saved

# Words consist of ASCII alphanumerics and any non-ASCII characters.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# Broadcast overhead per window, in addition to its text and item id.
ROW_BYTES = 16

# Each word is encoded as one symbol. The automaton searches transitions linearly, so the alphabet
# is kept small and words share symbols. Out-of-vocabulary words get a reserved symbol.
ALPHABET = ascii_letters
OTHER_WORD = "_"

_NORMALISATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, contaminated boolean, item_ids array<string>,"
    f" spans {SPANS_TYPE}, word_spans array<array<int>>"
)
_HIT_COLUMNS = ("item_ids", "word_spans")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    carry: Sequence[str] = ("doc_id",),
    automaton_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Flag the word spans in each document that match a window of any benchmark item.

    Both inputs are normalised: A-Z are lower-cased and non-alphanumeric ASCII characters are word
    separators. All windows are compiled into one automaton, which scans each text once without a
    shuffle. It has one state per word rather than per byte, and each candidate match is verified
    against the actual words.

    A field shorter than ``window`` is treated as a single window. Null texts and texts without
    words never match, in either input. Item ids are deduplicated, and items with a null id match
    but are omitted from ``item_ids``. Each document is evaluated on its text alone, so null ids and
    duplicate rows are allowed.

    Args:
        docs: DataFrame with a ``text`` column.
        benchmark: DataFrame with ``item_id`` and the columns in ``fields``.
        fields: The text columns of an item, such as its question and its answer.
        window: Words per window.
        carry: The columns of ``docs`` to pass through. Result columns take precedence by name.
        automaton_bytes: Maximum bytes of window text broadcast per automaton. Each task needs about
            10 times this much memory. Larger benchmarks are sharded across several passes, each of
            which rereads the texts and materialises only its matches.

    Returns:
        The ``carry`` columns, ``n_words``, ``n_hit``, ``contaminated``, the sorted ``item_ids`` as
        strings, and the merged half-open match intervals: ``spans`` in code points of the original
        text and ``word_spans`` in words.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    windows = saved(_extract_benchmark_windows(benchmark, fields, window))
    row_size = F.length("pattern") + zeroifnull(octet_length("item_id")) + ROW_BYTES
    n_shards = math.ceil(
        (windows.agg(F.sum(row_size)).first()[0] or 1) / automaton_bytes
    )
    shard_id = pmod(xxhash64("pattern", "item_id"), n_shards)
    *prior_shards, last_shard = (windows.filter(shard_id == i) for i in range(n_shards))

    texts = docs.select(*dict.fromkeys([*carry, "text"])).drop(*_HIT_COLUMNS)
    if prior_shards:
        hits = _hits_by_digest(texts, prior_shards)
        joined = texts.join(hits, _text_digest() == hits["digest"], "left")
        texts = joined.drop(hits["digest"])
    scanner_factory = partial(_make_scanner, _broadcast_patterns(last_shard))
    return map_texts(
        texts,
        scanner_factory,
        _FINDINGS_SCHEMA,
        carry,
        using=_HIT_COLUMNS if prior_shards else (),
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _hits_by_digest(docs: DataFrame, shards: Sequence[DataFrame]) -> DataFrame:
    """Scan against each shard of windows and return one row of hits per distinct matching text."""
    texts = docs.select(_text_digest().alias("digest"), "text")
    shard_hits = []
    for shard in shards:
        patterns = _broadcast_patterns(shard)
        scanned = map_texts(
            texts, partial(_make_scanner, patterns), _FINDINGS_SCHEMA, carry=["digest"]
        )
        shard_hits.append(
            saved(
                scanned.filter("contaminated")
                .select("digest", *_HIT_COLUMNS)
                .distinct()
            )
        )
        patterns.destroy()
    aggregates = (flatten(collect_list(name)).alias(name) for name in _HIT_COLUMNS)
    return saved(reduce(DataFrame.union, shard_hits).groupBy("digest").agg(*aggregates))


def _normalise_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _extract_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    def extract_windows(text: bytes) -> tuple:
        words = _normalise_words(text)
        starts = range(max(len(words) - window, 0) + 1 if words else 0)
        return (list({b" ".join(words[start : start + window]) for start in starts}),)

    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    items = map_texts(
        texts, lambda: extract_windows, "patterns array<binary>", carry=["item_id"]
    )
    return items.select(explode("patterns").alias("pattern"), "item_id").distinct()


def _broadcast_patterns(windows: DataFrame) -> Broadcast:
    """Broadcast one shard of windows as a mapping from pattern to item ids."""
    rows = windows.groupBy("pattern").agg(collect_list("item_id")).collect()
    return windows.sparkSession.sparkContext.broadcast(
        {bytes(pattern): ids for pattern, ids in rows}
    )


def _make_scanner(patterns: Broadcast) -> Callable[..., tuple]:
    ids_by_pattern = patterns.value
    vocabulary = dict.fromkeys(
        word for pattern in ids_by_pattern for word in pattern.split()
    )
    symbol_by_word = dict(zip(vocabulary, cycle(ALPHABET)))

    def encode_words(words: list[bytes]) -> str:
        return "".join(map(symbol_by_word.get, words, repeat(OTHER_WORD)))

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for pattern in ids_by_pattern:
        automaton.add_word(encode_words(pattern.split()))
    automaton.make_automaton()

    def scan(
        text: bytes, item_ids: list | None = None, word_spans: list | None = None
    ) -> tuple:
        words = _normalise_words(text)
        matched_spans = word_spans or []
        matched_patterns = set()
        for last_index, length in (
            automaton.iter(encode_words(words)) if ids_by_pattern else ()
        ):
            start, end = last_index + 1 - length, last_index + 1
            if (pattern := b" ".join(words[start:end])) in ids_by_pattern:
                matched_spans.append((start, end))
                matched_patterns.add(pattern)
        hits = merge_spans(matched_spans)
        n_hit = sum(end - start for start, end in hits)
        matched_ids = sorted(
            set(item_ids or ()).union(*map(ids_by_pattern.get, matched_patterns))
        )
        return (
            len(words),
            n_hit,
            n_hit > 0,
            matched_ids,
            _to_code_point_spans(text, hits),
            hits,
        )

    return scan


def _to_code_point_spans(
    text: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    if not word_spans:
        return []
    bounds = [word.span() for word in WORD.finditer(text.decode(errors="replace"))]
    return [(bounds[start][0], bounds[end - 1][1]) for start, end in word_spans]
