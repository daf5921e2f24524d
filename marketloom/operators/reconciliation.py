"""Reconcile the append-only truth and membership tables after reruns and interrupted runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from marketloom.functions.numbers import finite_or_null
from marketloom.partitioning import with_shuffle_hint

TRUTH_KEY = ["date", "universe", "symbol"]
VALUE_COLUMNS = ("close", "arith_ret", "log_ret")


def audit_store(truth: DataFrame, membership: DataFrame) -> DataFrame:
    """Count table rows, matched and orphaned symbols, and joined view rows per universe and date."""
    tagged_keys = truth.select(*TRUTH_KEY, lit(True).alias("is_truth")).unionByName(
        membership.select(*TRUTH_KEY, lit(False).alias("is_truth"))
    )
    key_counts = (
        tagged_keys.dropna()
        .groupBy(*TRUTH_KEY)
        .agg(
            count_if("is_truth").alias("truth"),
            count_if(~col("is_truth")).alias("member"),
        )
    )
    in_truth = col("truth") > 0
    in_membership = col("member") > 0
    return key_counts.groupBy("universe", "date").agg(
        F.sum("truth").alias("truth_rows"),
        F.sum("member").alias("membership_rows"),
        count_if(in_truth & in_membership).alias("matched_symbols"),
        count_if(~in_membership).alias("truth_only_symbols"),
        count_if(~in_truth).alias("membership_only_symbols"),
        F.sum(col("truth") * col("member")).alias("view_rows"),
    )


def find_missing_membership(truth: DataFrame, membership: DataFrame) -> DataFrame:
    """Return the distinct non-null truth keys that have no membership row."""
    truth_keys, membership_keys = (
        df.select(*TRUTH_KEY).dropna().distinct() for df in (truth, membership)
    )
    return truth_keys.join(with_shuffle_hint(membership_keys), TRUTH_KEY, "left_anti")


def find_null_key_rows(truth: DataFrame) -> DataFrame:
    """Return the rows with a null in any key column."""
    return truth.filter(" OR ".join(f"{name} IS NULL" for name in TRUTH_KEY))


def deduplicate_truth(truth: DataFrame) -> DataFrame:
    """Deduplicate to one row per non-null key, adding ``n_copies`` and a ``conflicting`` flag.

    No write timestamp is stored, so the row with the most non-null values is kept, with ties
    broken by the highest values.
    """
    non_null_count = sum(col(name).isNotNull().cast("int") for name in VALUE_COLUMNS)
    sort_key = struct(non_null_count.alias("filled"), *VALUE_COLUMNS)
    return (
        truth.dropna(subset=TRUTH_KEY)
        .withColumns({name: finite_or_null(col(name)) for name in VALUE_COLUMNS})
        .groupBy("symbol", "universe", "date")
        .agg(
            F.max(sort_key).alias("best"),
            F.min(sort_key).alias("worst"),
            count("*").alias("n_copies"),
        )
        .select(
            *TRUTH_KEY,
            *(f"best.{name}" for name in VALUE_COLUMNS),
            "n_copies",
            (col("best") != col("worst")).alias("conflicting"),
        )
    )


def count_rows_per_day(df: DataFrame, date_col: str) -> DataFrame:
    """Count rows and distinct universes per ``day``. Null dates form their own group."""
    return df.groupBy(col(date_col).alias("day")).agg(
        count("*").alias("n_rows"), count_distinct("universe").alias("n_universes")
    )
