"""A persistent, incrementally refreshed cache of the correlation networks."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    isnull,
    lag,
    lit,
    nvl2,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.functions.times import ONE_DAY
from marketloom.operators import bars, gaps, networks
from marketloom.operators.panel import ReturnPanel
from marketloom.operators.trading_days import TradingCalendar
from marketloom.partitioning import filter_to_member_symbols
from marketloom.plans.portfolios import build_rolling_panel
from marketloom.scratch import checkpoint
from marketloom.settings import WindowRules
from marketloom.sources.inputs import Inputs
from marketloom.sources.tables import TableSpec
from marketloom.sources.warehouse import Warehouse

_NETWORK_KEY = ["universe", "window_end"]

# Each edge stores the checksum of the symbols and closes that its network was built from.
NETWORK_CACHE = TableSpec(
    name="network_cache",
    columns={
        "universe": "string",
        "window_end": "date",
        "symbol_a": "string",
        "symbol_b": "string",
        "correlation": "double",
        "distance": "double",
        "checksum": "bigint",
    },
    key=(*_NETWORK_KEY, "symbol_a", "symbol_b"),
    dated_by="window_end",
)


def refresh_networks(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    rules: WindowRules = WindowRules(),
) -> DataFrame:
    """Refresh the cache to match a full rebuild, in a single write that is safe to interrupt.

    Returns one row per network with its action (``added``, ``rebuilt``, ``kept`` or ``removed``),
    edge count, new edge count and mean edge distance.
    """
    cache_table = warehouse.table(NETWORK_CACHE)
    cached_edges = cache_table.read()
    panel = build_rolling_panel(inputs, run_date, rules)
    action = (
        when(isnull("cached"), "added")
        .when(isnull("checksum"), "removed")
        .when(col("cached") != col("checksum"), "rebuilt")
        .otherwise("kept")
    )
    cached_checksums = cached_edges.groupBy(*_NETWORK_KEY).agg(
        F.max("checksum").alias("cached")
    )
    current_checksums = _compute_checksums(
        panel, bars.filter_valid_fetches(inputs["price_bars"], last=run_date - ONE_DAY)
    )
    actions = checkpoint(
        current_checksums.join(cached_checksums, _NETWORK_KEY, "full").withColumn(
            "action", action
        )
    )

    keys_to_build = actions.filter("action IN ('added', 'rebuilt')").select(
        *_NETWORK_KEY, "checksum"
    )
    panel_rows = panel.rows.join(keys_to_build, _NETWORK_KEY, "left_semi")
    trees = networks.build_spanning_trees(replace(panel, rows=panel_rows))
    built_edges = checkpoint(
        trees.rows.join(keys_to_build, _NETWORK_KEY).withColumn(
            "distance", networks.edge_distance()
        )
    )
    unchanged_edges = cached_edges.join(
        actions.filter("action = 'kept'"), _NETWORK_KEY, "left_semi"
    )
    edges = unchanged_edges.unionByName(built_edges.drop("n_symbols"))
    new_edges = built_edges.join(cached_edges, list(NETWORK_CACHE.key), "left_anti")
    report = checkpoint(_build_refresh_report(actions, edges, new_edges))

    changed_dates = TradingCalendar.of(
        actions.filter("action != 'kept'").selectExpr("window_end AS date")
    )
    if changed_dates:
        cache_table.replace_days(
            edges.filter(changed_dates.covers("window_end")), changed_dates.days
        )
    return report


def _compute_checksums(panel: ReturnPanel, fetches: DataFrame) -> DataFrame:
    """Checksum each network's forward-filled closes over its window and the preceding day.

    Uses a cumulative XOR of hashes per symbol, so a window's checksum is the XOR of two prefixes.
    """
    schedule = panel.schedule
    closes = bars.get_current_closes(filter_to_member_symbols(fetches, panel.series))
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    lagged_xor = lag("so_far", schedule.rules.lookback + 1, 0).over(symbol_window)
    symbol_checksums = (
        gaps.forward_fill(closes, schedule.calendar, schedule.rules.max_fill)
        .withColumn("hash", nvl2("close", xxhash64("symbol", "date", "close"), lit(0)))
        .withColumn("so_far", bit_xor("hash").over(symbol_window))
        .withColumn("checksum", col("so_far").bitwiseXOR(lagged_xor))
        .filter(schedule.ends().covers())
        .selectExpr("symbol", "date AS window_end", "checksum")
    )
    member_checksums = panel.rows.join(symbol_checksums, ["symbol", "window_end"])
    return member_checksums.groupBy(*_NETWORK_KEY).agg(
        bit_xor("checksum").alias("checksum")
    )


def _build_refresh_report(
    actions: DataFrame, edges: DataFrame, new_edges: DataFrame
) -> DataFrame:
    edge_stats = edges.groupBy(*_NETWORK_KEY).agg(
        count("*").alias("n_edges"), avg("distance").alias("mean_distance")
    )
    new_edge_counts = new_edges.groupBy(*_NETWORK_KEY).agg(
        count("*").alias("n_new_edges")
    )
    count_cols = (
        zeroifnull(name).cast("int").alias(name) for name in ("n_edges", "n_new_edges")
    )
    joined = actions.join(edge_stats, _NETWORK_KEY, "left").join(
        new_edge_counts, _NETWORK_KEY, "left"
    )
    return joined.select(*_NETWORK_KEY, "action", *count_cols, "mean_distance")
