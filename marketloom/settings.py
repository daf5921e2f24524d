"""Default job parameters and per-task size limits."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

# Indexes with a dedicated view, and the reference universe for comparisons.
INDEX_UNIVERSES = ("SP500", "DOW30", "NASDAQ100")
MAIN_UNIVERSE = "SP500"

# Bars dated before HISTORY_START are feed errors. The study period starts a year later.
HISTORY_START = date(2010, 1, 1)
STUDY_START = date(2011, 1, 1)

TRADING_DAYS_PER_YEAR = 252
MIN_HISTORY_DAYS = 252
MAX_FILL_DAYS = 5

# Time-to-live for cached prices, measured from the last fetch.
PRICE_CACHE_AGE = timedelta(days=1)

# Number of symbols in each of the central and peripheral portfolios.
PORTFOLIO_SIZE = 25

# Windows with fewer symbols cannot form a meaningful network and are skipped.
MIN_NETWORK_SYMBOLS = 3

VECTORS_PER_TASK = "spark.marketloom.vectorsPerTask"
TREE_NODES_PER_TASK = "spark.marketloom.treeNodesPerTask"
ROWS_PER_SORT = "spark.marketloom.rowsPerSort"
MODELS_PER_TASK = "spark.marketloom.modelsPerTask"


@dataclass(frozen=True)
class WindowRules:
    """Rolling window parameters and symbol eligibility criteria.

    Attributes:
        lookback: Window length in trading days.
        step: Trading days between consecutive windows, which is also the holding period.
        coverage: Minimum fraction of a window's days on which a symbol must have a close.
        max_fill: Longest gap, in trading days, to forward-fill with the last close.
        min_symbols: Windows with fewer eligible symbols are flagged but still analysed.
        min_history: Minimum number of closes a symbol must have by the end of the window.
    """

    lookback: int = 252
    step: int = 21
    coverage: float = 0.9
    max_fill: int = MAX_FILL_DAYS
    min_symbols: int = 200
    min_history: int = 0

    def __post_init__(self) -> None:
        if self.lookback < 2 or self.step < 1:
            raise ValueError("lookback must be at least 2 and step at least 1")
        if not 0 < self.coverage <= 1:
            raise ValueError("coverage must be above 0 and at most 1")

    @property
    def min_observed(self) -> int:
        """Minimum number of closes in a window needed to meet the coverage threshold."""
        return math.ceil(round(self.coverage * self.lookback, 9))


def vectors_per_task(spark: SparkSession) -> int:
    """Return the limit on return vectors per task; windows with more symbols are split."""
    return int(spark.conf.get(VECTORS_PER_TASK, "2500"))


def get_tree_nodes_per_task(spark: SparkSession) -> int:
    """Return the limit on tree nodes per task; larger trees are traversed with joins."""
    return int(spark.conf.get(TREE_NODES_PER_TASK, "50000"))


def get_rows_per_sort(spark: SparkSession) -> int:
    """Return the row limit for ranking a group in one task; larger groups are range-partitioned."""
    return int(spark.conf.get(ROWS_PER_SORT, "1000000"))


def get_models_per_task(spark: SparkSession) -> int:
    """Return the limit on models blended in one task; larger ensembles are blended with joins."""
    return int(spark.conf.get(MODELS_PER_TASK, "1500"))
