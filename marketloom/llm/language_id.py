"""Compression-based language identification: pick the language whose dictionary compresses best."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import groupby, islice
from string import ascii_lowercase
from zlib import crc32

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    floor,
    greatest,
    length,
    lit,
    map_from_arrays,
    substring,
    xxhash64,
)

from marketloom.llm.batches import map_texts

UNDETERMINED = "und"

# With a target length, the fast strategy leaves unmatched bytes uncompressed. Compressed size then
# reflects dictionary coverage, so a dictionary with no matches cannot score best.
COMPRESSION = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 17,
    "window_log": 20,
    "write_content_size": False,
}

# Compress in chunks so that back-references within a long text do not outweigh dictionary matches.
CHUNK_BYTES = 4096

# The compressor skips match finding in the last bytes of its input, and entirely for short inputs.
_PADDING = bytes(32)

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_lowercase else ord(" ")
    for byte in range(256)
)


def fit_dictionaries(
    labelled: DataFrame,
    rows_per_language: int = 500,
    chars_per_row: int = 600,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build the content of a raw zstandard dictionary for each language from a bounded sample.

    The sample consists of the distinct texts with the smallest hashes, so it is independent of row
    order and duplicates. Rows with a null ``lang`` or no letters are ignored. Each dictionary lists
    the sampled words by ascending document frequency, as matches near the end are cheapest to encode.

    Args:
        labelled: DataFrame with ``text`` and ``lang`` columns; other columns are ignored.
        rows_per_language: The number of texts to sample per language.
        chars_per_row: The number of characters to take from the middle of each text.
        max_languages: Maximum number of labels, to bound the model size. Exceeding it is an error.
    """
    valid = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed = valid.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    counts = hashed.groupBy("lang").agg(approx_count_distinct("draw"))
    n_texts = dict(counts.limit(max_languages + 1).collect())
    if len(n_texts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    if not n_texts:
        return {}

    # Scaled hashes are uniform on [0, 1], so a threshold that oversamples retains the smallest.
    count_by_lang = map_from_arrays(lit(list(n_texts)), lit(list(n_texts.values())))
    is_candidate = (
        col("draw") * count_by_lang[col("lang")] <= 2 * rows_per_language + 50
    )
    offset = greatest(floor((length("text") - chars_per_row) / 2), lit(0))
    excerpt = substring("text", offset + 1, lit(chars_per_row))
    sample = sorted(
        hashed.filter(is_candidate).select("lang", "draw", excerpt).distinct().collect()
    )
    return {
        lang: _build_dictionary_content(
            text for _, _, text in islice(rows, rows_per_language)
        )
        for lang, rows in groupby(sample, key=lambda row: row.lang)
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language whose dictionary gives the smallest compressed size for each full text.

    Case, digits and ASCII punctuation are ignored, and words are deduplicated within each chunk.

    If a text is null or has no letters, or there are no dictionaries, it is labelled ``und`` with a
    score of zero and rejected. Ties are broken by language name and have a margin of zero. With a
    single language, the margin is one. Each row is classified on its text alone, so null ids and
    duplicate rows are allowed.

    Args:
        docs: DataFrame with a ``text`` column.
        dictionaries: The result of :func:`fit_dictionaries`.
        min_margin: Predictions with a margin below this threshold are rejected.
        carry: The columns to pass through. Result columns take precedence by name.

    Returns:
        The ``carry`` columns, ``lang_pred``, ``score`` (the normalised probability implied by the
        code lengths), ``margin`` (the size reduction relative to the runner-up) and ``rejected``.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    schema = "lang_pred string, score double, margin double, rejected boolean"
    return map_texts(
        docs, lambda: _make_classifier(broadcast.value, min_margin), schema, carry
    )


def _extract_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()


def _build_dictionary_content(texts: Iterable[str]) -> bytes:
    doc_freq = Counter(word for text in texts for word in set(_extract_words(text)))
    return _pad_words(
        b" ".join(
            sorted(doc_freq, key=lambda word: (doc_freq[word], crc32(word), word))
        )
    )


def _pad_words(words: bytes) -> bytes:
    return b" " + words + b" " + _PADDING


def _split_into_chunks(text: str) -> list[bytes]:
    """Split the full text into chunks and deduplicate the words within each chunk.

    A repeated word would be encoded as a back-reference, which gives no signal about the dictionary.
    """
    words = b" ".join(_extract_words(text))
    chunks = (
        words[start : start + CHUNK_BYTES].split()
        for start in range(0, len(words), CHUNK_BYTES)
    )
    return [_pad_words(b" ".join(dict.fromkeys(chunk))) for chunk in chunks]


def _make_compressed_size_fn(content: bytes) -> Callable[[list[bytes]], int]:
    """Return a function that sums the compressed sizes of chunks, excluding frame overhead."""
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**COMPRESSION)
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    frame_overhead = len(compressor.compress(b""))
    return lambda chunks: sum(
        len(compressor.compress(chunk)) - frame_overhead for chunk in chunks
    )


def _make_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[bytes], tuple]:
    size_fns = {
        lang: _make_compressed_size_fn(content)
        for lang, content in dictionaries.items()
    }

    def classify(data: bytes) -> tuple:
        text = data.decode(errors="replace")
        if not size_fns or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        chunks = _split_into_chunks(text)
        (best_size, lang), *others = sorted(
            (size_fn(chunks), lang) for lang, size_fn in size_fns.items()
        )
        score = 1 / (1 + sum(256.0 ** (best_size - size) for size, _ in others))
        margin = 1 - best_size / others[0][0] if others else 1.0
        return lang, score, margin, margin < min_margin

    return classify
