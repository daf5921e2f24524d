"""Small synthetic corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa

# Intermediate and output column names of the operators, used to test for name collisions.
CLASHING_COLUMNS = (
    "anchor blob block count done fingerprint findings found held_out kept leader length lines"
    " n_words place row score spans start text_hash words"
).split()

SYLLABLES = {
    "north": "ka ki ko ta ti to na ni no sa si so ra ri ro".split(),
    "south": "bé lu mou ve zè dal que ph ieu gn".split(),
    "east": "жа ли му до ве шу ры ск".split(),
}


def generate_text(seed, n_words, lang="north"):
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows():
    """Return (id, text) pairs with nulls, duplicate ids and rows, repeated passages and a very long text."""
    passage = generate_text("passage", 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "Ünï ÇODE stays 😀 A-Z\x00x y\x85z"),
        (6, f"{generate_text(6, 70)} {passage}\n{generate_text(7, 30)}"),
        (7, f"{passage.upper()} {passage}"),
        (8, generate_text(8, 120, "south")),
        (8, generate_text(8, 120, "south")),
        (9, generate_text(9, 80)),
        (9, f"{generate_text(10, 60)}\t{passage}"),
        (-3, f"{generate_text(11, 5)} {passage[:400]}"),
        (None, f"{passage} {generate_text(12, 60, 'east')}"),
        (None, generate_text(12, 60, "east")),
        (None, None),
        (10, "a" * 1500),
        (11, "ab cd " * 400),
        (12, "x ab cd ab cd " + "ab cd " * 30),
        (13, f"{generate_text(13, 12_000)} {passage} {generate_text(13, 100)}"),
        (2**62, generate_text(9, 80).replace(" ", "  ", 1)),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **dict.fromkeys(CLASHING_COLUMNS, pa.array(["clash"] * len(rows), pa.string())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def to_multiset(rows):
    """Convert rows, including nested ones, to a multiset of tuples for unordered comparison."""

    def to_hashable(value):
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(map(to_hashable, rows))
