"""Detect each file's licence from its own notices, falling back to the nearest licence file."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from marketloom.llm.corpus import bind_once, text_or_empty
from marketloom.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from marketloom.partitioning import (
    broadcast_if_small,
    with_shuffle_hint,
    repartition_by_keys,
)
from marketloom.scratch import saved

UNRECOGNISED = "NOASSERTION"

LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying|copyright)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"

# A line containing one of these keywords starts a candidate notice of each length in NOTICE_LINES.
NOTICE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights reserved|public domain|permission|redistribut"
)
NOTICE_LINES = (1, 2, 3, 4, 6, 8, 12, 16, 24)

_WORD = r"[a-z0-9]+"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each file's declared licence, or else that of its nearest licensed directory.

    The full text is searched, since notices can appear in footers as well as headers. Licence
    files are also compared in full. The most similar template is selected, with ties broken by
    licence name, but any licence takes precedence over a bare "all rights reserved". A directory
    takes the best match among its licence files. If none of them is recognised, it gets
    ``NOASSERTION`` and does not inherit from its parent.

    Null text declares no licence, and a file with a null path has no directory. Empty path
    segments are skipped. Duplicate rows and paths are preserved.

    Args:
        files: Rows with ``text`` and ``path``. The first path segment should name the repository.
        templates: Pairs of licence name and template text.
        min_similarity: Minimum TF-IDF cosine similarity for a passage to match a template.
        carry: Columns to pass through, unless an output column has the same name. Other columns
            are ignored.

    Returns:
        The passthrough columns, ``path``, ``licence``, ``similarity``, ``stated_in`` (the file
        declaring the licence) and ``inherited``. The last four are null if no licence is found.
    """
    output_cols = ("path", "licence", "similarity", "stated_in", "inherited")
    segments = array_remove(split("path", "/"), "")
    is_licence_file = col("path").rlike(LICENCE_FILE_PATTERN).eqNullSafe(True)
    parsed_files = saved(
        files.select(
            struct(
                *(name for name in carry if name.lower() not in output_cols), "path"
            ).alias("row"),
            F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias(
                "directory"
            ),
            is_licence_file.alias("is_licence_file"),
            _extract_passages(text_or_empty(), is_licence_file).alias("passages"),
        ).selectExpr(
            "*",
            "size(passages) > 0 AS has_passages",
            "unhex(sha2(to_json(passages), 256)) AS notices",
        )
    )
    unique_notices = parsed_files.filter("has_passages").dropDuplicates(["notices"])
    passages = repartition_by_keys(
        unique_notices.select("notices", posexplode("passages")), "notices"
    )
    similarities = _compute_similarities(
        passages.toDF("notices", "place", "passage"), templates
    )
    best_match = F.min(_match_struct(col("licence"), col("similarity"))).alias("match")
    candidates = similarities.filter(col("similarity") >= min_similarity)
    matches = saved(candidates.groupBy("notices").agg(best_match))

    fallback_match = when(
        col("is_licence_file"), _match_struct(lit(UNRECOGNISED), lit(0.0))
    )
    match = coalesce("match", fallback_match).alias("match")
    declared_licence = when(match.isNotNull(), struct(match, col("row.path")))
    # Most files have no passages and would share one join key, so bypass the join to avoid skew.
    joined = parsed_files.filter("has_passages").join(
        with_shuffle_hint(matches), "notices", "left"
    )
    file_licences = joined.unionByName(
        parsed_files.filter("NOT has_passages"), allowMissingColumns=True
    )
    file_licences = file_licences.withColumn("own", declared_licence)
    resolved = coalesce("own", "above")
    return file_licences.join(
        with_shuffle_hint(_resolve_inherited_licences(file_licences)),
        "directory",
        "left",
    ).select(
        "row.*",
        resolved["match"]["licence"].alias("licence"),
        resolved["match"]["similarity"].alias("similarity"),
        resolved["path"].alias("stated_in"),
        when(resolved.isNotNull(), isnull("own")).alias("inherited"),
    )


def _extract_passages(text: Column, is_licence_file: Column) -> Column:
    """Extract distinct passages starting on keyword lines, plus the full text of a licence file."""

    def extract_notices(lines: Column) -> Column:
        def build_windows(start: Column) -> Column:
            return array(
                *(concat_ws(" ", F.slice(lines, start, n)) for n in NOTICE_LINES)
            )

        windows = transform(
            lines,
            lambda line, i: when(
                line.rlike(NOTICE_KEYWORD_PATTERN), build_windows(i + 1)
            ),
        )
        return flatten(array_compact(windows))

    # Split on sentence boundaries too, to detect notices that start mid-paragraph.
    notices = when(
        text.rlike(NOTICE_KEYWORD_PATTERN),
        bind_once(split(text, r"\n|\. (?=\p{Lu})"), extract_notices),
    )
    full_text = array(when(is_licence_file, text))
    return array_distinct(array_compact(concat(coalesce(notices, array()), full_text)))


def _match_struct(licence: Column, similarity: Column) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    rank = (
        when(licence == UNRECOGNISED, 2)
        .when(licence == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    return struct(
        rank.alias("rank"),
        (1 - similarity).alias("distance"),
        licence.alias("licence"),
        similarity.alias("similarity"),
    )


def _compute_similarities(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the cosine similarity of each passage to every template that shares a term with it.

    Terms are word unigrams and bigrams, looked up in an inverted index. Out-of-vocabulary terms get
    the maximum IDF and contribute only to the norm of the passage vector.
    """
    index, max_idf = _build_inverted_index(passages.sparkSession, templates)

    def extract_terms(words: Column) -> Column:
        def build_bigram(word: Column, i: Column) -> Column:
            return concat(get(words, i - 1), lit(" "), word)

        return concat(words, array_compact(transform(words, build_bigram)))

    words = regexp_extract_all(lower("passage"), lit(_WORD), 0)
    terms = passages.select(
        "notices", "place", explode(bind_once(words, extract_terms)).alias("term")
    )
    weight = (1 + log("count")) * coalesce("idf", lit(max_idf))
    vectors = (
        terms.groupBy("notices", "place", "term")
        .count()
        .join(broadcast_if_small(index), "term", "left")
        .withColumn(
            "norm", sqrt(F.sum(weight**2).over(Window.partitionBy("notices", "place")))
        )
        .select(
            "notices", "place", (weight / col("norm")).alias("own"), inline("postings")
        )
    )
    cosine = F.round(F.sum(col("own") * col("weight")), 9).alias("similarity")
    return vectors.groupBy("notices", "place", "template", "licence").agg(cosine)


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, float]:
    """Return an inverted index of the L2-normalised template vectors, and the maximum IDF."""
    template_words = (re.findall(_WORD, text.lower()) for _, text in templates)
    counts = [
        Counter([*words, *map(" ".join, pairwise(words))]) for words in template_words
    ]
    doc_freqs = Counter(term for terms in counts for term in terms)
    if not doc_freqs:
        raise ValueError("The templates have no words")
    idf = {
        term: 1 + math.log((1 + len(counts)) / (1 + n)) for term, n in doc_freqs.items()
    }

    postings = {term: [] for term in idf}
    for template_id, ((licence, _), terms) in enumerate(zip(templates, counts)):
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in terms.items()
        }
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term].append(
                {"template": template_id, "licence": licence, "weight": weight / norm}
            )
    columns = {
        "term": list(idf),
        "idf": list(idf.values()),
        "postings": list(postings.values()),
    }
    return spark.createDataFrame(pa.table(columns)), max(idf.values())


def _resolve_inherited_licences(file_licences: DataFrame) -> DataFrame:
    """Return the match from the nearest licence file in or above each directory, as ``above``."""
    licensed_dirs = saved(
        file_licences.filter("is_licence_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min("own").alias("statement"))
    )
    depth = explode(sequence(lit(0), size("directory"))).alias("depth")
    return saved(
        file_licences.select("directory")
        .distinct()
        .select("directory", depth)
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
        .join(with_shuffle_hint(licensed_dirs), "ancestor")
        .groupBy("directory")
        .agg(max_by("statement", "depth").alias("above"))
    )
