"""Each query equals the SQL statement of its result, on the small and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from barlake.plans import gold_queries, history_queries, lake_queries, metric_queries, provider_queries, raw_queries
from barlake.plans.raw_queries import _IN_LATEST_FOLDER, TYPED_RAW_SQL
from tests.compare import duckdb_frame, mismatches

# Queries that type a batch strictly: a record that does not type fails the
# job.  The value says which records the batch covers.
STRICT = {name: "TRUE" for name in ("bronze_cast", "dedup_bars")}
STRICT.update({name: _IN_LATEST_FOLDER for name in (
    "distinct_tickers", "merge_history", "merge_history_new_wins", "touched_history", "union_by_name",
    "transform_summary", "sink_bronze", "sink_silver")})


def _untyped(folder: str, scope: str) -> int:
    sql = f"SELECT count(*) AS n FROM ({TYPED_RAW_SQL}) WHERE NOT ok AND {scope}"
    return int(duckdb_frame(folder, sql)["n"][0])

PAIRS = {
    provider_queries: ["normalize_bar", "round_price", "round_metric", "format_dates", "adjust_prices",
                       "filter_date_range", "source_price_history", "filter_universe", "date_offsets",
                       "asof_next_bar", "extract_batch"],
    raw_queries: ["bronze_cast", "dedup_bars", "cast_numeric", "parse_dates", "suffix_filter",
                  "check_close_positive", "check_volume_positive", "check_high_ge_low", "quality_report",
                  "quality_by_month", "landing_coverage",
                  "scan_raw_day", "distinct_tickers", "merge_history", "merge_history_new_wins",
                  "touched_history", "union_by_name", "transform_summary"],
    gold_queries: ["gold_metrics", "ma7", "ma30", "daily_return", "volatility_30", "rsi14", "price_delta",
                   "avg_gain14", "avg_loss14", "daily_return_ffill", "prices_and_metrics", "close_leaderboard",
                   "days_per_ticker", "filter_date", "project_columns", "sort_series", "first_record",
                   "dedup_history", "scan_silver_history", "partition_parts", "layer_keys", "json_roundtrip"],
    history_queries: ["raw_versions", "reconcile_layers", "readjust_history", "correct_history", "index_beta",
                      "monthly_bars", "crossover_trades"],
    metric_queries: ["error_alarm", "daily_max_alarm"],
    lake_queries: ["rebuild_lake", "sink_bronze", "sink_silver", "sink_raw_json", "sink_csv_gz",
                   "register_gold_table", "export_query_result", "ticker_lake", "catch_up_lake", "backfill_ingest"],
}
CASES = [(module, name) for module, names in PAIRS.items() for name in names]


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_equals_statement(spark, request, scale, module, name):
    folder = request.getfixturevalue(scale)
    if name in STRICT and _untyped(folder, STRICT[name]):
        with pytest.raises(Exception, match="bronze typing failed|rejected"):
            getattr(module, name)(spark, folder).toPandas()
        return
    got = getattr(module, name)(spark, folder).toPandas()
    want = duckdb_frame(folder, getattr(module, f"{name.upper()}_SQL"))
    assert mismatches(got, want) == []
