"""Incremental secret scanning: each distinct text is scanned only once per rule version.

File versions are treated as content-addressed *blobs*, keyed by the SHA-256 of their text. A ledger
records which blobs were scanned with which rule versions, and the offsets of any findings. It never
stores the secrets themselves. Implemented entirely with Spark SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    lit,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from marketloom.llm.corpus import text_or_empty
from marketloom.partitioning import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    with_shuffle_hint,
)
from marketloom.scratch import saved
from marketloom.sources.locations import Location

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
LEDGER_SCHEMA = f"blob binary, kind string, version int, spans {SPANS_TYPE}"
FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Bump its version whenever its pattern or minimum length changes.

    Attributes:
        kind: Secret type used to label findings.
        version: Rule version. Blobs already scanned with this kind and version are skipped.
        pattern: Java regular expression that must not match the empty string. Its leftmost
            non-overlapping matches are reported in full.
        group: Capture group containing the secret itself.
        min_length: Minimum secret length in characters. Matches with shorter secrets are dropped.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        1,
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)

# Publicly documented formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", 1, r"-----BEGIN [A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", 1, r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "url_password",
        1,
        r"://[^\s:/@]{1,128}:([^\s/@]{1,256})@",
        group=1,
        min_length=6,
    ),
)


def blob_hash() -> Column:
    """Return the SHA-256 hash of ``text``, treating null as an empty string."""
    return unhex(sha2(text_or_empty(), 256))


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table with one row per scanned blob and rule version.

    Rows are independent, so an interrupted scan can safely be rerun.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = DEFAULT_RULES

    def __post_init__(self) -> None:
        if not self.rules or len({rule.kind for rule in self.rules}) < len(self.rules):
            raise ValueError("There must be rules, each of its own kind")

    def entries(self) -> DataFrame:
        """Read all entries: ``blob``, ``kind``, ``version`` and ``spans`` (empty if clean)."""
        Location(self.spark, self.folder).make_folder()
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def scan(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Update the ledger incrementally and return the findings for every input row.

        Null text is treated as empty and has no findings. Findings are joined by content hash, so
        IDs and paths may be null, and duplicate rows are preserved. Findings of different kinds
        may overlap.

        Args:
            docs: One row per file or document version, with a ``text`` column.
            carry: Identifying columns to pass through, such as commit and path. A column named
                ``findings`` is excluded, and unlisted columns are ignored.

        Returns:
            The passthrough columns and ``findings``, each with its ``kind``, ``start`` and
            exclusive ``end`` in code points, sorted by start and then by rule order.
        """
        self.update(docs)
        passthrough_cols = [name for name in carry if name.lower() != "findings"]
        rows = docs.select(
            struct(*passthrough_cols).alias("row"), blob_hash().alias("blob")
        )
        findings = coalesce("findings", array().cast(FINDINGS_TYPE)).alias("findings")
        return rows.join(saved(self._findings()), "blob", "left").select(
            "row.*", findings
        )

    def without_secrets(self, docs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select the given columns from rows in which :meth:`scan` finds no secrets.

        Anti-joins on the hashes of flagged blobs only, so no text is shuffled when there are few.
        """
        self.update(docs)
        flagged = saved(
            self._current().filter(size("spans") > 0).select("blob").distinct()
        )
        rows = docs.select(struct(*columns).alias("row"), blob_hash().alias("blob"))
        return rows.join(broadcast_if_small(flagged), "blob", "left_anti").select(
            "row.*"
        )

    def update(self, docs: DataFrame) -> None:
        """Scan and append the (blob, current rule version) pairs missing from the ledger."""
        _scan_blobs(self.unseen(docs), self.rules).write.mode("append").parquet(
            self.folder
        )

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``blob`` to scan, with its ``text`` and pending kinds (``due``).

        Pending blobs are identified by hash alone. When there are few, such as after a day of
        commits, other texts are filtered out at the scan, so known history is never shuffled.
        """
        blobs = docs.select(blob_hash().alias("blob"), text_or_empty().alias("text"))
        kinds = lit([rule.kind for rule in self.rules])
        current_entries = self._current()
        if current_entries.isEmpty():
            return blobs.dropDuplicates(["blob"]).withColumn("due", kinds)

        scanned = current_entries.groupBy("blob").agg(collect_set("kind").alias("done"))
        pending = saved(
            blobs.select("blob")
            .distinct()
            .join(with_shuffle_hint(scanned), "blob", "left")
            .select("blob", coalesce(array_except(kinds, "done"), kinds).alias("due"))
            .filter(size("due") > 0)
        )
        if pending.count() <= MAX_BROADCAST_KEYS:
            blobs = blobs.join(broadcast(pending.select("blob")), "blob", "left_semi")
        return blobs.dropDuplicates(["blob"]).join(with_shuffle_hint(pending), "blob")

    def _current(self) -> DataFrame:
        kinds, versions = zip(*((rule.kind, rule.version) for rule in self.rules))
        version_by_kind = map_from_arrays(lit(list(kinds)), lit(list(versions)))
        return self.entries().filter(col("version") == version_by_kind[col("kind")])

    def _findings(self) -> DataFrame:
        """Return each blob's sorted findings under the current rules, omitting clean blobs."""
        rule_order = array_position(
            lit([rule.kind for rule in self.rules]), col("kind")
        )
        sorted_findings = sort_array(
            collect_set(struct("start", rule_order, "end", "kind"))
        )
        findings = transform(
            sorted_findings, lambda x: struct(x["kind"], x["start"], x["end"])
        )
        spans = self._current().select("blob", "kind", inline("spans"))
        return spans.groupBy("blob").agg(findings.cast(FINDINGS_TYPE).alias("findings"))


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with its pending (``due``) rules and return the new ledger entries.

    Spark SQL does not expose match offsets, but it does return the matches and the gaps between
    them. Offsets are cumulative sums of their lengths, which takes linear time for any match count.
    """
    rule_results = blobs.select(
        "blob", array(*map(_match_rule, rules)).alias("outcomes")
    )
    matches = (
        rule_results.repartition("blob")
        .select("blob", inline_outer("outcomes"))
        .dropna(subset="kind")
        .select(
            "blob",
            "kind",
            "version",
            posexplode_outer("matches").alias("place", "match"),
        )
    )
    match_window = Window.partitionBy("blob", "kind").orderBy("place")
    length = col("match.length")
    end = F.sum(col("match.gap") + length).over(match_window)
    span = when(
        col("match.passes"), struct((col("end") - length).alias("start"), "end")
    )
    grouped_matches = matches.withColumn("end", end).groupBy("blob", "kind", "version")
    return grouped_matches.agg(sort_array(collect_list(span)).alias("spans"))


def _match_rule(rule: Rule) -> Column:
    """Return a struct of the rule's matches in ``text``, or null if the rule is not pending."""
    pattern = lit(rule.pattern)

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: F.length(part))

    secret_lengths = get_lengths(regexp_extract_all("text", pattern, rule.group))
    match_lengths = get_lengths(regexp_extract_all("text", pattern, 0))
    matches = arrays_zip(
        get_lengths(split("text", pattern)).alias("gap"),
        match_lengths.alias("length"),
        transform(secret_lengths, lambda length: length >= rule.min_length).alias(
            "passes"
        ),
    )
    rule_result = struct(
        lit(rule.kind).alias("kind"),
        lit(rule.version).alias("version"),
        when(col("text").rlike(rule.pattern), matches).alias("matches"),
    )
    return when(array_contains("due", rule.kind), rule_result)
