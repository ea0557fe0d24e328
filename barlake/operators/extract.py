"""Extraction: choosing, adjusting, normalising and stamping provider bars.

Each request (or universe ticker) looks forward from its target day for the
first provider bar less than ``horizon`` days ahead.  The lookup is an
equi-join: each distinct ticker and target day expands into its few candidate
dates with ``sequence`` and meets the provider rows on (ticker, date), so
neither a popular ticker nor an often repeated request forms a hot group.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.casting import double_to_long
from barlake.functions.dates import target_days
from barlake.functions.rounding import nan_to_null, round_price
from barlake.session import broadcast_if_small
from barlake.sources.provider import PROVIDER_COLUMNS, near_days, with_local_date

PRICES = ("open", "high", "low", "close")
BAR_FIELDS = ("open", "high", "low", "close", "volume", "adj_close")
HORIZON_DAYS = 5
DEFAULT_SOURCE = "provider_a"
DEFAULT_VERSION = "1.0.0"


def default_clock(run_date: date) -> datetime:
    """The daily run's clock: 21:00 UTC on the run date."""
    return datetime(run_date.year, run_date.month, run_date.day, 21, 0, tzinfo=timezone.utc)


def universe_requests(requests: DataFrame, tickers: DataFrame) -> DataFrame:
    """Requests whose ticker equals, byte for byte, a configured ticker."""
    configured = broadcast_if_small(tickers.filter(F.col("in_universe")).select("ticker").distinct())
    return requests.join(configured, "ticker", "left_semi").select(*requests.columns)


def in_window(bars: DataFrame, target: date | str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Bars with local ``date`` in [target, target + horizon days)."""
    start = F.lit(str(target)).cast("date")
    return bars.filter((F.col("date") >= start) & (F.col("date") < F.date_add(start, horizon)))


def adjusted(open_: Column, high: Column, low: Column, close: Column, adj_close: Column) -> dict[str, Column]:
    """Scale open, high and low by adj_close / close and take adj_close as close.

    Rows without an adjusted close are unchanged; a NaN or zero close leaves
    the factor undefined and all four prices NULL.  Volume is not touched.
    """
    undefined = F.isnan(close) | (close == 0)
    factor = F.try_divide(adj_close, F.when(~undefined, close))

    def scale(price: Column, new: Column) -> Column:
        return F.when(adj_close.isNull(), price).when(undefined, F.lit(None).cast("double")).otherwise(new)

    return {
        "open": scale(open_, open_ * factor),
        "high": scale(high, high * factor),
        "low": scale(low, low * factor),
        "close": scale(close, adj_close),
    }


def adjust_prices(provider: DataFrame) -> DataFrame:
    cols = adjusted(*[F.col(c) for c in (*PRICES, "adj_close")])
    return provider.withColumns(cols)


def normalized(bars: DataFrame) -> DataFrame:
    """Prices rounded to 4 decimals from the exact binary value, NaN as NULL,
    volume truncated toward zero to BIGINT."""
    return bars.withColumns({
        **{p: round_price(F.col(p)) for p in PRICES},
        "volume": double_to_long(F.col("volume")),
    })


def normalize_bar(provider: DataFrame, tickers: DataFrame) -> DataFrame:
    rows = with_local_date(provider, tickers)
    return normalized(rows).select("ticker", "date", *PRICES, "volume")


def stamped(bars: DataFrame, clock: datetime, source: str = DEFAULT_SOURCE,
            version: str = DEFAULT_VERSION) -> DataFrame:
    """Adds ``ingested_at``, ``source`` and ``extractor_version``."""
    instant = F.lit(clock.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
    return bars.withColumns({
        "ingested_at": instant,
        "source": F.lit(source),
        "extractor_version": F.lit(version),
    })


def best_bars(provider: DataFrame, tickers: DataFrame) -> DataFrame:
    """One ``bar`` per ticker and local ``date``.

    Of several rows the earliest instant wins, then one with a volume, then one
    with an adjusted close; the remaining fields break any further tie.
    """
    rows = with_local_date(provider.select(*PROVIDER_COLUMNS), tickers)
    bar = F.struct("date", "ts", nan_to_null(F.col("volume")).isNull().alias("_no_volume"),
                   F.col("adj_close").isNull().alias("_not_adjusted"), *BAR_FIELDS)
    return rows.groupBy("ticker", "date").agg(F.min(bar).alias("bar"))


def next_bars(requests: DataFrame, provider: DataFrame, tickers: DataFrame, run_date: date,
              horizon: int = HORIZON_DAYS, keep_unmatched: bool = False) -> DataFrame:
    """For each request, the first provider bar on or after its target day.

    ``requests`` needs ``ticker`` and ``target_date`` (NULL means the run
    date).  Output: the request columns plus ``target`` and a ``bar`` struct
    (NULL when no bar lies in [target, target + horizon)).

    The same ticker and day are often requested many times, so each distinct
    pair is looked up once and the answers are joined back.
    """
    target, _ = target_days(F.col("target_date"), F.lit(run_date), horizon)
    asked = requests.withColumn("target", target)
    pairs = asked.select("ticker", "target").distinct()
    dated = pairs.withColumn("date", F.explode(F.sequence(F.col("target"), F.date_add(F.col("target"), horizon - 1))))
    found = dated.join(best_bars(provider, tickers), ["ticker", "date"]).groupBy("ticker", "target").agg(F.min("bar").alias("bar"))
    return asked.join(found, ["ticker", "target"], "left" if keep_unmatched else "inner").select(*requests.columns, "target", "bar")


def asof_next_bar(requests: DataFrame, provider: DataFrame, tickers: DataFrame, run_date: date) -> DataFrame:
    found = next_bars(requests.select("request_id", "ticker", "target_date"), provider, tickers, run_date)
    return found.filter(F.col("bar").isNotNull()).select(
        "request_id", "ticker", F.col("target").alias("target_date"),
        F.col("bar.date").alias("bar_date"), F.col("bar.close").alias("close"))


def extracted(found: DataFrame, clock: datetime, source: str, version: str) -> DataFrame:
    """Status, error text and the normalised bar for chosen candidates."""
    bar = F.col("bar")
    adj = adjusted(*[bar[c] for c in (*PRICES, "adj_close")])
    volume = nan_to_null(bar["volume"])
    status = (F.when(bar.isNull(), F.lit("no_data"))
              .when(volume.isNull(), F.lit("error"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    error = F.when(status == "error", F.format_string(
        "no volume in the provider bar of %s on %s", F.col("ticker"), bar["date"].cast("string")))
    out = found.withColumns({"status": status, "error": error})
    instant = stamped(out, clock, source, version)
    return instant.withColumns({
        "date": F.when(ok, bar["date"]),
        **{p: F.when(ok, round_price(adj[p])) for p in PRICES},
        "volume": F.when(ok, double_to_long(volume)),
        "ingested_at": F.when(ok, F.col("ingested_at")),
        "source": F.when(ok, F.col("source")),
        "extractor_version": F.when(ok, F.col("extractor_version")),
    })


def extract_batch(requests: DataFrame, provider: DataFrame, tickers: DataFrame, run_date: date,
                  clock: datetime | None = None, source: str = DEFAULT_SOURCE,
                  version: str = DEFAULT_VERSION) -> DataFrame:
    """One row per request with status ok, no_data or error.

    A failing request never affects another: errors are rows, not exceptions.
    """
    clock = clock or default_clock(run_date)
    found = next_bars(requests.select("request_id", "ticker", "target_date"), provider, tickers,
                      run_date, keep_unmatched=True)
    out = extracted(found, clock, source, version)
    return out.select("request_id", F.col("target").alias("target_date"), "status", "error", "ticker",
                      "date", *PRICES, "volume", "ingested_at", "source", "extractor_version")


def extract_day(tickers: DataFrame, provider: DataFrame, target: date, clock: datetime | None = None,
                source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION) -> DataFrame:
    """One row per universe ticker for target day ``target``."""
    clock = clock or default_clock(target)
    universe = (tickers.filter(F.col("in_universe")).select("ticker").distinct()
                .withColumn("target_date", F.lit(target).cast("date")))
    near = near_days(provider, target, target + timedelta(days=HORIZON_DAYS))
    found = next_bars(universe, near, tickers, target, keep_unmatched=True)
    out = extracted(found, clock, source, version)
    return out.select("ticker", "date", *PRICES, "volume", "ingested_at", "source", "extractor_version",
                      "status", "error")


def extract_runs(tickers: DataFrame, provider: DataFrame, first: date, last: date, clock: datetime,
                 source: str = DEFAULT_SOURCE, version: str = DEFAULT_VERSION) -> DataFrame:
    """``extract_day`` for every Monday to Friday ``target`` in [first, last], without the tickers that have no data.

    A bar serves the target days up to ``HORIZON_DAYS`` before it, so the bars
    are dealt to the days; nothing pairs all tickers with all days.
    """
    universe = tickers.filter(F.col("in_universe"))
    near = near_days(provider, first, last + timedelta(days=HORIZON_DAYS))
    served = F.explode(F.sequence(F.date_sub("date", HORIZON_DAYS - 1), F.col("date")))
    in_range = F.col("target").between(F.lit(first), F.lit(last)) & (F.weekday("target") < 5)
    found = (best_bars(near, universe).withColumn("target", served).filter(in_range)
             .groupBy("ticker", "target").agg(F.min("bar").alias("bar")))
    return extracted(found, clock, source, version).drop("bar")


def request_days(requests: DataFrame, run_date: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each request's target day, window end and the replay default (yesterday)."""
    target, end = target_days(F.col("target_date"), F.lit(run_date), horizon)
    return requests.select("request_id", target.alias("target"), end.alias("window_end"),
                           F.date_sub(F.lit(run_date), 1).alias("replay_default"))
