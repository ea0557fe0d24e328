"""Structured Streaming form of the error alarm.

Job metrics arrive out of order, some days late, and some are re-sent.  The
stream keeps the distinct error events it has seen in ``events``,
partitioned by the UTC day of their window, and the alarm windows in
``alarms``, partitioned the same way.  Each micro-batch rewrites only the
days it touches, from the stored events of those days plus its own, so:

* a late event is counted in its window whatever its lateness (there is no
  watermark to drop it), and the window's alarm row is updated;
* a re-sent copy, in the same or a later batch, counts once;
* a retried batch rewrites the same partitions with the same content, so a
  restart from the checkpoint never double counts.

The rows of every alarm window the batch changed are also appended to
``alarm_updates`` under the batch id, as the stream's output of changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.dates import utc_date
from barlake.operators.alarms import COPY_KEY, metric_rows, window_sums, window_start
from barlake.schemas import RUN_EVENT_SCHEMA
from barlake.sources.lake import in_partitions, materialize, partition_values, path_exists

EVENT_FIELDS = COPY_KEY + ["day"]


@dataclass(frozen=True)
class AlarmStore:
    spark: SparkSession
    root: str
    seconds: int = 300
    threshold: float = 1.0

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, name: str, like: DataFrame) -> DataFrame:
        path = self._path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], like.schema)
        return self.spark.read.schema(like.schema).option("pathGlobFilter", "*.parquet").parquet(path)

    def _replace(self, df: DataFrame, name: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(self._path(name)))

    def events_like(self, batch: DataFrame) -> DataFrame:
        return batch.select(*EVENT_FIELDS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        errors = metric_rows(batch, "Errors").withColumn(
            "day", utc_date(window_start(F.col("ts"), self.seconds)))
        errors = materialize(errors.select(*EVENT_FIELDS))
        days = partition_values(errors.select("day"))
        if not days:
            return
        stored = self._read("events", errors).filter(in_partitions(["day"], days))
        merged = materialize(stored.unionByName(errors).distinct())
        self._replace(merged, "events")
        sums = window_sums(merged, self.seconds).withColumn("day", utc_date(F.col("window_start")))
        alarms = materialize(sums.filter(F.col("errors") >= self.threshold))
        self._replace(alarms, "alarms")
        changed = alarms.join(errors.select("job", window_start(F.col("ts"), self.seconds).alias("window_start"))
                              .distinct(), ["job", "window_start"], "left_semi")
        (changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self._path("alarm_updates")))

    def alarms(self) -> DataFrame:
        path = self._path("alarms")
        cols = ["job", "window_start", "window_end", "errors"]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame(
                [], "job string, window_start timestamp, window_end timestamp, errors double")
        return self.spark.read.option("pathGlobFilter", "*.parquet").parquet(path).select(*cols)


def start_alarm_stream(spark: SparkSession, store: AlarmStore, source: str, checkpoint: str,
                       files_per_trigger: int = 1000):
    """Start the alarm stream over Parquet metric files landing in ``source``.

    Processes what is available, then stops; a new start with the same
    ``checkpoint`` resumes after the last committed batch.
    """
    stream = (spark.readStream.schema(RUN_EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))
    return (stream.writeStream.foreachBatch(lambda df, batch_id: store.apply(df, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
