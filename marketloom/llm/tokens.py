"""Byte-pair encoding (BPE) tokenisation with a published vocabulary."""

import os
from base64 import b64decode
from collections.abc import Callable, Iterator

import regex
import tiktoken
from pyspark.sql import SparkSession

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY = 1_000_000

# Pre-tokenisation pattern that GPT-2 style vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so encode in chunks of this size.
STRETCH_CHARS = 8192

_WORD_END = regex.compile(r"(?r)(?<=\S)[ \n]")


class Tokenizer:
    """BPE tokeniser that broadcasts a local vocabulary, so executors do not need the file.

    Args:
        spark: The Spark session.
        path: File of base64 tokens and their ranks, in tiktoken format. Defaults to
            ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment
            variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, "rb") as vocab_file:
            ranks = {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, vocab_file)
            }
        if len(ranks) > MAX_VOCABULARY:
            raise ValueError(f"{path} has more than {MAX_VOCABULARY} tokens")
        self.end_id = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def encoder(self) -> Callable[[bytes], list[int]]:
        """Build an encoder from UTF-8 text to token ids plus a final ``end_id``; one per task."""
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

        def encode(text: bytes) -> list[int]:
            token_ids = []
            for chunk in _split_into_chunks(text.decode(errors="replace")):
                token_ids += encoding.encode_ordinary(chunk)
            return [*token_ids, self.end_id]

        return encode


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split at word ends, which no token can span, or at the size limit if a chunk has none."""
    start = 0
    while len(text) - start > STRETCH_CHARS:
        word_end = _WORD_END.search(text, start + 1, start + STRETCH_CHARS)
        end = word_end.start() if word_end else start + STRETCH_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
