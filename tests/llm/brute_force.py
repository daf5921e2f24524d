"""Brute-force reference implementations of the operators, on lists of (id, text) pairs."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby

import xxhash

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def to_intervals(positions):
    groups = groupby(enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0])
    runs = ([position for _, position in group] for _, group in groups)
    return [(run[0], run[-1] + 1) for run in runs]


def covered_positions(starts, width):
    return {start + offset for start in starts for offset in range(width)}


def repeated_bytes(rows, width=200):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, width)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = covered_positions(
            (i for i, w in enumerate(sliding_windows(text, width)) if counts[w] > 1),
            width,
        )
        deduplicated = bytes(byte for i, byte in enumerate(text) if i not in removed)
        yield doc_id, len(text), len(removed), to_intervals(removed), deduplicated


def repeated_windows(rows, width=50):
    docs = [
        (math.inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(docs):
        for window in sliding_windows(words, width):
            first_seen.setdefault(window, sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, docs):
        duplicate_starts = (
            i
            for i, w in enumerate(sliding_windows(words, width))
            if first_seen[w] < sort_key
        )
        removed = covered_positions(duplicate_starts, width)
        deduplicated = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), to_intervals(removed), deduplicated


def compute_fingerprint(text, width=4):
    words = split_words(lowercase_ascii(text))
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64(' '.join(s), seed=42).intdigest():064b}" for s in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def group_near_duplicates(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    similar_pairs = (
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return connected_components(fingerprints, similar_pairs)


def find_simhash_groups(rows):
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    groups = group_near_duplicates(fingerprints)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in groups[fingerprint]
        ]
        yield doc_id, fingerprint, min(set(member_ids) - {None}, default=None)


def contamination(rows, items, width=10):
    def tokenize(text):
        return list(
            re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tuple(token[0] for token in tokenize(text))
        for ngram in sliding_windows(words, min(width, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens, hits, item_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            for i, ngram in enumerate(
                sliding_windows(tuple(token[0] for token in tokens), size)
            ):
                if ngram in item_ids_by_ngram:
                    hits.update(range(i, i + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        spans = [
            (tokens[start].start(), tokens[end - 1].end())
            for start, end in to_intervals(hits)
        ]
        sorted_item_ids = sorted(map(str, item_ids))
        yield doc_id, len(tokens), len(hits), bool(
            hits
        ), sorted_item_ids, spans, to_intervals(hits)


def find_secrets(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def compute_quality_metrics(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 5))
    repeated = covered_positions(
        (i for i, w in enumerate(sliding_windows(words, 5)) if counts[w] > 1), 5
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fit_unigram_scorer(training_texts):
    """Return a scorer giving a text's total and known token counts, the training token count and log10 probability."""

    def tokenize(text):
        return [*split_words(lowercase_ascii(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log_probs = (
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, sum(log_probs)

    return score


def fit_context_tree_scorer(training_texts, depth):
    """Return a scorer that sums the change in the root's weighted log10 probability from adding each bit."""

    def iter_bit_decisions(text):
        data = (
            b"\n" * depth
            + " ".join(split_words(lowercase_ascii(text))).encode()
            + b"\n"
        )
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            for n in range(8):
                yield bits[:n], data[i - depth : i][::-1], int(bits[n])

    counts, children = Counter(), defaultdict(set)
    for text in training_texts:
        for bit_prefix, context, bit in iter_bit_decisions(text):
            for length in range(depth + 1):
                counts[bit_prefix, context[:length], bit] += 1
                children[bit_prefix, context[:length]].add(context[: length + 1])

    @cache
    def log_kt(zeros, ones):
        numerator_logs = (
            math.log(n + 0.5) for count in (zeros, ones) for n in range(count)
        )
        return math.fsum(numerator_logs) - math.fsum(
            math.log(n + 1) for n in range(zeros + ones)
        )

    @cache
    def log_weighted(bit_prefix, node, context=None, added_bit=None):
        if context is not None and not context.startswith(node):
            return log_weighted(bit_prefix, node)
        log_node = log_kt(
            *(counts[bit_prefix, node, bit] + (bit == added_bit) for bit in (0, 1))
        )
        if len(node) == depth:
            return log_node
        child_nodes = children[bit_prefix, node] | (
            {context[: len(node) + 1]} if context else set()
        )
        log_children = sum(
            log_weighted(bit_prefix, child, context, added_bit) for child in child_nodes
        )
        return max(log_node, log_children) + math.log(
            (1 + math.exp(-abs(log_node - log_children))) / 2
        )

    def score(text):
        log_probs = (
            log_weighted(p, b"", c, bit) - log_weighted(p, b"")
            for p, c, bit in iter_bit_decisions(text)
        )
        return sum(log_probs) / math.log(10)

    return score
