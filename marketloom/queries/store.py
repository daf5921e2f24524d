"""Queries that backfill, export, audit and repair the warehouse tables."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import metrics, reconciliation
from marketloom.plans import backfill, export, maintenance, nightly
from marketloom.queries.common import (
    RUN_DATE,
    RUN_TIME,
    create_seeded_warehouse,
    create_empty_warehouse,
)
from marketloom.scratch import new_scratch_path
from marketloom.settings import MAIN_UNIVERSE
from marketloom.sources.csv_files import read_yearly_files
from marketloom.sources.inputs import Inputs, read_input
from marketloom.sources.tables import CORE_TABLES, MEMBERSHIP, TRUTH
from marketloom.sources.warehouse import Warehouse

RECENT_START = date(2025, 10, 1)
LAST_DELIVERY = datetime(2025, 1, 1, tzinfo=UTC)


def full_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill of an empty warehouse and return the truth table."""
    warehouse = create_empty_warehouse(spark)
    backfill.full_backfill(Inputs(spark, data_dir), warehouse)
    return warehouse.table(TRUTH).read()


def membership_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the membership table, applying current membership to every date."""
    warehouse = create_empty_warehouse(spark)
    backfill.backfill_membership(Inputs(spark, data_dir), warehouse)
    return warehouse.table(MEMBERSHIP).read()


def backfill_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a full backfill's output or skip reason for each universe."""
    return backfill.Backfill(Inputs(spark, data_dir)).summary()


def recent_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the main universe's recent returns on raw closes and return the truth table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    backfill.recent_backfill(inputs, warehouse, MAIN_UNIVERSE, RECENT_START, RUN_DATE)
    return warehouse.table(TRUTH).read()


def point_in_time_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time truth table free of survivorship bias."""
    warehouse = create_empty_warehouse(spark)
    backfill.build_point_in_time_truth(Inputs(spark, data_dir), warehouse)
    return warehouse.table(backfill.POINT_IN_TIME_TRUTH).read()


def truth_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new backfill into the truth table and return each row with its merge outcome."""
    warehouse = create_seeded_warehouse(spark, data_dir, TRUTH)
    return backfill.merge_backfill(Inputs(spark, data_dir), warehouse)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill and return the inserted and skipped row counts."""
    warehouse = create_seeded_warehouse(spark, data_dir, TRUTH, MEMBERSHIP)
    return backfill.resume_backfill(Inputs(spark, data_dir), warehouse)


def yearly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly CSV files and read them back."""
    export_dir = new_scratch_path(spark, "export")
    export.export_years(Inputs(spark, data_dir), export_dir, RUN_DATE)
    return read_yearly_files(spark, export_dir)


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the yearly export files with their row counts."""
    return export.manifest(Inputs(spark, data_dir), RUN_DATE)


def export_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the yearly export against its manifest, as a downstream consumer would."""
    inputs = Inputs(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    export.export_years(inputs, export_dir, RUN_DATE)
    return export.verify_delivery(export.manifest(inputs, RUN_DATE), export_dir)


def export_delivery_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an export built as of ``LAST_DELIVERY`` and report which files changed."""
    export_dir = new_scratch_path(spark, "export")
    export.export_years(
        Inputs(spark, data_dir, LAST_DELIVERY), export_dir, LAST_DELIVERY.date()
    )
    return export.sync_delivery(Inputs(spark, data_dir), export_dir, RUN_DATE).drop(
        "path"
    )


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job, reopen the warehouse and count its rows.

    Counts are per universe and day, for every table and view.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, data_dir, *CORE_TABLES)
    nightly.run_nightly(inputs, inputs["prediction_files"], warehouse, RUN_TIME)
    reopened_database = f"{warehouse.database}_reopened"
    return nightly.summarise_warehouse(
        Warehouse(spark, str(warehouse.root), reopened_database, warehouse.period)
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load existing data into a new warehouse and return row counts per table and day."""
    return maintenance.set_up_warehouse(
        Inputs(spark, data_dir), create_empty_warehouse(spark)
    )


def universe_truth_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three index views over the warehouse tables and return their union."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, TRUTH, MEMBERSHIP, period="day"
    )
    return reduce(
        DataFrame.union, map(spark.table, maintenance.create_index_views(warehouse))
    )


def truth_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and orphaned truth and membership rows per universe and day."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.audit_store(
        inputs["stored_truth"], inputs["stored_membership"]
    )


def membership_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the membership rows needed for the views to include all truth rows."""
    return maintenance.repair_membership(
        create_seeded_warehouse(spark, data_dir, TRUTH, MEMBERSHIP)
    )


def truth_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite and return the truth table, deduplicated by key."""
    return maintenance.compact_truth(create_seeded_warehouse(spark, data_dir, TRUTH))


def metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged metric per day, with its change from the previous run."""
    return metrics.compute_trend(read_input(spark, data_dir, "stored_metrics"))
