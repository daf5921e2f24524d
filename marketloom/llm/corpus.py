"""Corpus table readers, and row keys for documents with null or duplicate ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit, transform, xxhash64

from marketloom.partitioning import repartition_if_small

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

ROW_KEY = ("doc_id", "text_hash")
ROW_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from ``data_dir``."""
    reader = spark.read.schema(DOCUMENT_SCHEMA)
    return repartition_if_small(reader.parquet(f"{data_dir}/documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``benchmark.parquet``, the test items to exclude from training, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation in Spark lambdas."""
    return transform(array(value), func)[0]


def in_fold(fold: int, folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string maps to ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id``."""
    return xxhash64("text")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``. Rows share a key only if both id and text match."""
    return docs.select(
        col("doc_id").cast("bigint"), text_hash().alias("text_hash"), "text"
    )


def join_on_row_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames on ``ROW_KEY``, using null-safe equality for ``doc_id``."""
    right = right.withColumnsRenamed({"doc_id": "fact_id", "text_hash": "fact_hash"})
    condition = col("doc_id").eqNullSafe(col("fact_id")) & (
        col("text_hash") == col("fact_hash")
    )
    return left.join(right, condition, how).drop("fact_id", "fact_hash")
