"""Heuristic quality rules, evaluated once into a ledger table of metrics and failure bitmasks.

Only :func:`measure` reads the text. Policies and ablations use the bitmasks, so trying another
policy only requires scanning the small ledger. Implemented entirely with Spark SQL functions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from marketloom.llm.corpus import bind_once, text_or_empty

REPEAT_WINDOW = 5

# Failure condition for each rule, based on Rae et al. (2021) and Raffel et al. (2020). A rule's
# position determines its bit, so stored ledgers stay valid as long as rules are only appended.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 40 * n_letters",
    "too_long": "n_words > 100000",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the combined bitmask for the named rules."""
    return sum({1 << list(RULES).index(name) for name in rules})


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. Bump the version on any change so that runs can be compared."""

    version: str
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return ``failed_bits`` masked to this policy's rules."""
        return col("failed_bits").bitwiseAND(rule_bitmask(self.rules))

    def keeps(self) -> Column:
        """Return whether a ledger row passes all of this policy's rules."""
        return self.failures() == 0


BASE_POLICY = Policy("base-1", ("too_short", "repeated_phrases"))
PROSE_POLICY = Policy("prose-1", tuple(name for name in RULES if name != "too_long"))


def measure(docs: DataFrame) -> DataFrame:
    """Compute the quality ledger: each document's ``doc_id``, metrics and ``failed_bits``.

    Words are split on ASCII whitespace and lines on line feeds. Null or empty text gets zero for
    every metric and fails ``too_short``. Values exactly at a threshold pass. Each row is processed
    independently and in full, without a shuffle, so null IDs and duplicate rows are allowed. Other
    columns are ignored.

    The metrics are ``n_words``; ``word_chars`` (code points in words), including ``n_letters``,
    ``n_capitals`` and ``n_symbols`` (``#*$%&|<>``); ``n_lines`` (non-blank lines), including
    ``n_dup_lines`` (duplicates of an earlier line); and ``n_repeat_words`` (words in five-word
    windows that occur more than once in the text).
    """
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": regexp_extract_all("text", lit(r"\S+"), 0),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    # Count each character class by matching either the class or its complement, whichever is rarer.
    word_chars = length(concat_ws("", "words"))
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_letters": word_chars - _count_chars(r"[^\p{L}\s]+"),
        "n_capitals": _count_chars(r"\p{Lu}+"),
        "n_symbols": _count_chars(r"[#*$%&|<>]+"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    metrics = tokenized.select(
        "doc_id",
        *(expr.cast("bigint").alias(name) for name, expr in metric_exprs.items()),
    )
    bits = (
        F.expr(condition).cast("bigint") * rule_bitmask([name])
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failed_bits", sum(bits))


def write_ledger(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the ledger to a new directory as Parquet and read it back."""
    ledger = measure(docs)
    ledger.write.parquet(output_dir)
    return docs.sparkSession.read.schema(ledger.schema).parquet(output_dir)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the rejection ``reasons`` to the ledger."""
    failed_rules = (when(~Policy(name, (name,)).keeps(), name) for name in policy.rules)
    reasons = array_compact(array(*failed_rules).cast("array<string>"))
    return ledger.withColumns(
        {"policy": lit(policy.version), "kept": policy.keeps(), "reasons": reasons}
    )


def compute_rule_ablations(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Compute the effect of removing each rule from each policy. An empty ledger yields no rows.

    The ledger is pre-aggregated to one row per bitmask, and all statistics derive from those rows.

    Returns:
        One row per ``policy`` and ``rule`` with the number of documents that pass the policy
        (``n_kept``), fail the rule (``n_failed``) and would be recovered by removing it
        (``n_regained``, with their word count in ``words_regained``). ``overlap_bits`` is the
        bitmask of the policy's other rules that fail together with this one.
    """
    bitmask_counts = ledger.groupBy("failed_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rule_structs = (
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            lit(rule_bitmask([name])).cast("bigint").alias("bit"),
            policy.failures().alias("failures"),
        )
        for policy in policies
        for name in policy.rules
    )
    agg_exprs = (
        "sum(if(failures = 0, n_docs, 0)) AS n_kept",
        "sum(if(failures & bit != 0, n_docs, 0)) AS n_failed",
        "sum(if(failures = bit, n_docs, 0)) AS n_regained",
        "sum(if(failures = bit, n_words, 0)) AS words_regained",
        "bit_or(if(failures & bit != 0, failures ^ bit, 0)) AS overlap_bits",
    )
    by_rule = bitmask_counts.select("n_docs", "n_words", inline(array(*rule_structs)))
    return by_rule.groupBy("policy", "rule").agg(*map(F.expr, agg_exprs))


def _count_chars(pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all("text", lit(pattern), 0)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Most texts have none and skip the sort."""
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    fields = [f"word{offset}" for offset in range(REPEAT_WINDOW)]
    shifted = (
        F.slice(words, offset + 1, n_windows).alias(name)
        for offset, name in enumerate(fields)
    )
    phrases = transform(
        arrays_zip(*shifted),
        lambda window: concat_ws(" ", *(window[name] for name in fields)),
    )

    def with_index(phrase: Column, i: Column) -> Column:
        return struct(phrase.alias("phrase"), i.alias("at"))

    def compute_coverage(phrases: Column) -> Column:
        starts = bind_once(
            sort_array(transform(phrases, with_index)), _find_repeat_starts
        )
        return when(
            size(array_distinct(phrases)) < size(phrases), _count_covered_words(starts)
        )

    return zeroifnull(when(n_windows > 1, bind_once(phrases, compute_coverage)))


def _find_repeat_starts(ordered: Column) -> Column:
    def has_adjacent_duplicate(window: Column, i: Column) -> Column:
        return window["phrase"].isin(
            *(get(ordered, i + offset)["phrase"] for offset in (-1, 1))
        )

    return sort_array(F.filter(ordered, has_adjacent_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows. ``starts`` must be in ascending order."""

    def merge_window(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        return array(acc[0] + end - greatest(start, acc[1]), end)

    return aggregate(starts, array(lit(0), lit(0)), merge_window, lambda acc: acc[0])
