"""Column layouts of the lake's layers and of its input tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw records keep every field as the text that landed.
RAW_FIELDS = [
    "ticker", "date", "open", "high", "low", "close", "volume",
    "ingested_at", "source", "extractor_version",
]
RAW_SCHEMA = T.StructType(
    [T.StructField("file_key", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
)

# The typed bar shared by bronze, silver and the first ten gold columns.
BAR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("extractor_version", T.StringType()),
])
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]

INDICATOR_COLUMNS = ["ma7", "ma30", "daily_return", "volatility_30", "rsi14"]
GOLD_SCHEMA = T.StructType(
    BAR_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# The market-data provider's daily history.
PROVIDER_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
])

RUN_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])
