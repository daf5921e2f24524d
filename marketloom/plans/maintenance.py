"""Jobs that initialise the warehouse and repair its tables after reruns or interrupted runs."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketloom.operators import reconciliation
from marketloom.scratch import checkpoint
from marketloom.settings import INDEX_UNIVERSES
from marketloom.sources.inputs import Inputs
from marketloom.sources.tables import (
    CORE_TABLES,
    MEMBERSHIP,
    METRICS,
    PREDICTIONS,
    TRUTH,
    TableSpec,
)
from marketloom.sources.warehouse import Warehouse

TRUTH_QUARANTINE = replace(TRUTH, name="truth_set_aside")

# Maps each core table to the input table that holds its historical data.
_HISTORY_INPUT_TABLES = {
    TRUTH.name: "stored_truth",
    MEMBERSHIP.name: "stored_membership",
    PREDICTIONS.name: "stored_predictions",
    METRICS.name: "stored_metrics",
}


def load_history(inputs: Inputs, warehouse: Warehouse, *specs: TableSpec) -> None:
    """Load historical data into the given core tables unchanged. The load is idempotent."""
    for spec in specs:
        warehouse.table(spec).append_once(
            inputs[_HISTORY_INPUT_TABLES[spec.name]], batch="history"
        )


def set_up_warehouse(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Create and load the core tables, and return daily row counts for reconciliation."""
    load_history(inputs, warehouse, *CORE_TABLES)

    def count_daily_rows(spec: TableSpec) -> DataFrame:
        counts = reconciliation.count_rows_per_day(
            warehouse.table(spec).read(), spec.dated_by
        )
        return counts.select(lit(spec.name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(count_daily_rows, CORE_TABLES))


def create_index_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the truth view for each index, and return the view names."""
    return [warehouse.create_universe_view(universe) for universe in INDEX_UNIVERSES]


def repair_membership(warehouse: Warehouse) -> DataFrame:
    """Append a membership row for every truth key that lacks one, and return those rows."""
    membership_table = warehouse.table(MEMBERSHIP)
    truth = warehouse.table(TRUTH).read()
    missing = checkpoint(
        reconciliation.find_missing_membership(truth, membership_table.read())
    )
    membership_table.append(missing)
    return missing


def compact_truth(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the truth table by key and quarantine null-key rows in ``truth_set_aside``.

    Returns the deduplicated rows with the original row count per key and a conflict flag.
    """
    truth_table, quarantine_table = map(warehouse.table, (TRUTH, TRUTH_QUARANTINE))
    # An interrupted run may already have quarantined some of these rows.
    quarantine_table.append(
        reconciliation.find_null_key_rows(truth_table.read()).exceptAll(
            quarantine_table.read()
        )
    )
    deduplicated = checkpoint(reconciliation.deduplicate_truth(truth_table.read()))
    truth_table.replace(deduplicated)
    return deduplicated
