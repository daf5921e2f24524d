"""Definitions of the four core tables. Job-specific tables are defined in their job's module."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a warehouse table. All columns are nullable.

    Attributes:
        name: The table's name in the warehouse.
        columns: Column names and their SQL types, in order.
        key: The intended grain. Used as the merge key and the sort order within files.
        dated_by: The date column from which partitions are derived.
        defaults: Default SQL expressions for the columns that a writer may omit.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    dated_by: str = "date"
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


TRUTH = TableSpec(
    name="truth",
    columns={
        "date": "date",
        "universe": "string",
        "symbol": "string",
        "close": "double",
        "arith_ret": "double",
        "log_ret": "double",
    },
    key=("universe", "symbol", "date"),
)

MEMBERSHIP = TableSpec(
    name="universe_membership",
    columns={"date": "date", "universe": "string", "symbol": "string"},
    key=("universe", "symbol", "date"),
)

PREDICTIONS = TableSpec(
    name="predictions",
    columns={
        "date": "date",
        "universe": "string",
        "symbol": "string",
        "pred_log_ret": "double",
        "model_name": "string",
        "version": "string",
        "run_timestamp": "timestamp",
    },
    key=("universe", "symbol", "date", "model_name", "version", "run_timestamp"),
    defaults={"run_timestamp": "current_timestamp()"},
)

METRICS = TableSpec(
    name="metrics_history",
    columns={
        "run_date": "date",
        "universe": "string",
        "metric": "string",
        "value": "double",
        "window": "string",
        "run_timestamp": "timestamp",
    },
    key=("universe", "metric", "window", "run_date", "run_timestamp"),
    dated_by="run_date",
    defaults={"run_timestamp": "current_timestamp()"},
)

CORE_TABLES = (TRUTH, MEMBERSHIP, PREDICTIONS, METRICS)
