"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code [23, 12, 7].

A fingerprint is split into three segments, each padded to a 23-bit word. Each word is within
Hamming distance 3 of exactly one codeword, its *nearest*, and within distance 4 of one or six
*nearby* codewords. For words at distance 1, each word's nearest codeword is nearby to the other.
Words at distance 2 share a nearby codeword.

Up to four differing bits can be distributed over three segments in two ways:

- One segment matches exactly, so another differs in at most two bits. The first key type combines
  the exact bits of one segment with a nearby codeword of another.
- Two segments differ in one bit each, and the third in one or two. The second key type combines a
  nearby codeword from each segment. At least one of the three must be a nearest codeword, which
  loses no matches because each fingerprint can contribute its own.

Fingerprints within distance 4 therefore always share a key. Each fingerprint has about 100 keys of
33 to 36 bits, and the collision probability for unrelated fingerprints is below one in ten million.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
MAX_NEARBY = 6

# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (GENERATOR << shift)
    return words


def build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, by weight, padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    table = [[] for _ in range(2**CHECK_BITS)]
    for error, syndrome in zip(errors.tolist(), compute_syndromes(errors).tolist()):
        table[syndrome].append(error)
    return np.array([row + [-1] * (MAX_NEARBY - len(row)) for row in table])


def nearby_codeword_indices(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of each word's nearby codewords, nearest first, padded with -1."""
    errors = table[compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)


def compute_fuzzy_keys(
    fingerprints: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all fuzzy keys and, for each key, the index of its source fingerprint."""
    segments = [fingerprints >> offset & (2**width - 1) for offset, width in SEGMENTS]
    nearby = [nearby_codeword_indices(segment, table).T for segment in segments]

    # Keys built from the -1 padding are negative and are filtered out below.
    keys = [
        nearby[0][first] << 2 * INDEX_BITS
        | nearby[1][second] << INDEX_BITS
        | nearby[2][third]
        for first, second, third in product(range(MAX_NEARBY), repeat=3)
        if 0 in (first, second, third)
    ]
    for key_type, (exact, fuzzy) in enumerate(permutations(range(3), 2), start=1):
        keys.extend(
            key_type << 3 * INDEX_BITS | segments[exact] << INDEX_BITS | nearby[fuzzy]
        )
    keys = np.column_stack(keys)
    return keys[keys >= 0], np.nonzero(keys >= 0)[0]
