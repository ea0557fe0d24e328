"""Structured Streaming from landed raw records to silver and gold.

A file stream picks up raw records as they land.  Each micro-batch is
handled by ``foreachBatch`` in four steps, each a pure function of what is
already stored, so a retried or restarted batch converges to the same
tables and the result does not depend on how records were split into
micro-batches:

1. the batch's records are kept in ``landings`` under their key's day and the
   batch id (a retry rewrites only its own partitions);
2. for every day the batch touches, the day's current raw records (the
   latest landing per key over all landings so far) are typed; records that
   do not type go to ``quarantine``, the rest, one per (ticker, date) with the
   smallest key, become the day's bronze;
3. silver for the years those bars fall in (in a lake filed by ticker, only
   the touched tickers' years) is the stored history plus, for pairs the
   history lacks, the bronze row of the earliest day and smallest key; stored
   rows always win;
4. gold is recomputed for the tickers the batch touched, from their earliest
   touched date to the last row whose indicators look back on a touched one.

Which tickers and years a batch touches is noted under ``touched`` before the
first layer changes.  After a failure the stream repeats the batch, and the note
still names bars that the failed attempt has already taken out of bronze, so
silver and gold catch up without being compared as a whole.

There is no watermark: a bar landing days late is still merged and the
indicators after it are recomputed.  The state a batch reads is bounded by
the days it touches, not by the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.bronze import typed_days
from barlake.operators.merge import completed_history
from barlake.plans import lake_jobs
from barlake.schemas import BAR_COLUMNS, RAW_SCHEMA
from barlake.session import broadcast_if_small
from barlake.sources.lake import (DAY_PARTS, MONTH_PARTS, Lake, day_parts_of_key, in_partitions, materialize,
                                  partition_values)


def apply_landings(lake: Lake, records: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of raw records into bronze, silver and gold."""
    lake.record_landings(records, batch_id)
    landed = lake.landings()
    keyed = landed.filter(F.col("batch") == batch_id).select("file_key").withColumns(day_parts_of_key())
    days = partition_values(keyed.select(*DAY_PARTS))
    if not days:
        return
    months = sorted({d[:2] for d in days})
    day_rows = (landed.filter(in_partitions(MONTH_PARTS, months))
                .select(*RAW_SCHEMA.fieldNames()).withColumns(day_parts_of_key())
                .filter(in_partitions(DAY_PARTS, days)))
    typed = materialize(typed_days(day_rows))
    rejected = typed.filter("not ok").select("landed.*", "reason")
    if not rejected.isEmpty():
        lake.quarantine_records(rejected)

    old_bronze = lake.bronze().filter(in_partitions(DAY_PARTS, days)).select("ticker", "date")
    bronze = typed.filter("ok")
    touched = lake.note_touched(old_bronze.unionByName(bronze.select("ticker", "date")), batch_id)
    # A day that has no good record left gets a row without a ticker, which replaces its earlier bars.
    empty = typed.groupBy("folder_date").agg(F.max("ok").alias("any"), F.min("file_key").alias("file_key")).filter("not any")
    nothing = [F.lit(None).cast(bronze.schema[c].dataType).alias(c) for c in BAR_COLUMNS]
    lake.replace_bronze(bronze.select(*BAR_COLUMNS, "file_key").unionByName(empty.select(*nothing, "file_key")), together=True)

    rebuild_silver(lake, touched.select("ticker", "year"))
    lake_jobs.recompute_gold(lake, touched.select("ticker", F.col("first_date").alias("_start"), F.col("last_date").alias("_last")))


def rebuild_silver(lake: Lake, touched: DataFrame) -> None:
    """Silver of the ``touched`` tickers' years: stored history plus bronze pairs it lacks, first day winning.

    A lake filed by year rewrites these years for all tickers.  What is
    rewritten may have lost its last bar, so it is named as something to clear.
    """
    years = [r[0] for r in touched.select("year").distinct().collect()]
    if not years:
        return
    in_years = F.lit(False)
    for y in years:
        in_years = in_years | ((F.col("date") >= F.lit(f"{y:04d}-01-01").cast("date"))
                               & (F.col("date") < F.lit(f"{y + 1:04d}-01-01").cast("date")))
    history, bronze = lake.history().filter(in_years), lake.bronze().filter(in_years)
    emptied = lake.spark.createDataFrame([(None, y) for y in years], "ticker string, year int")
    if lake.by_ticker:
        emptied = touched
        own = broadcast_if_small(touched.select(F.col("ticker").alias("_ticker"), F.col("year").alias("_year")))
        of_touched = (F.col("ticker") == F.col("_ticker")) & (F.year("date") == F.col("_year"))
        history, bronze = (rows.join(own, of_touched, "left_semi") for rows in (history, bronze))
    bronze = bronze.select(*BAR_COLUMNS, "file_key", "year", "month", "day")
    folder = F.make_date(*[F.col(p).cast("int") for p in ("year", "month", "day")])
    bronze = bronze.withColumn("folder_date", folder).drop("year", "month", "day")
    lake.replace_silver(completed_history(history, bronze, ["folder_date", "file_key"]), emptied)


def start_raw_stream(spark: SparkSession, lake: Lake, source: str, checkpoint: str,
                     files_per_trigger: int = 1000):
    """Start the stream over Parquet raw records landing in ``source``.

    Runs until all available files are processed, then stops; starting it
    again with the same ``checkpoint`` resumes after the last committed batch.
    """
    stream = (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))
    return (stream.writeStream.foreachBatch(lambda df, batch_id: apply_landings(lake, df, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_lake(lake: Lake, stored: DataFrame) -> None:
    """A lake ready for the stream: history and silver from ``stored``, gold from silver."""
    lake.replace_history(stored)
    lake_jobs.seed(lake, lake.history())
