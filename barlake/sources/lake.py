"""The lake's layers on any file system Spark can reach.

Layout under a root folder:

* ``raw``: landed records as JSON Lines, every field as text, partitioned by
  the ``year``, ``month`` and ``day`` of the key's folder;
* ``bronze``: typed, deduplicated day batches (Parquet), partitioned like raw
  by the day they were landed under;
* ``silver``: insert-only bar history (Parquet), partitioned by the bar's year
  and sorted by (ticker, date) inside each file, or by ticker and year in a
  lake that is filed ``by_ticker``;
* ``gold``: silver with indicators, partitioned like silver;
* ``quarantine``: raw records that failed typing, partitioned like raw;
* ``history``: the stored history a lake starts from, partitioned like
  silver and never rewritten by the jobs;
* ``landings``: every raw record a stream has picked up, partitioned by the
  key's month and the micro-batch that brought it;
* ``touched``: the tickers and years that each micro-batch changes, from which date to which;
* reports under names of their own, partitioned by year, and their ``counts``.

Replacing a day or a year uses dynamic partition overwrite, so other
partitions stay untouched.  Such a write may read the partitions it replaces:
the old files go only when all new ones are complete.  What is read again
after that is first materialised, so a lost executor can recompute it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.dates import partition_parts
from barlake.functions.keys import folder_date, is_data_file
from barlake.operators.dedup import current_raw
from barlake.schemas import BAR_COLUMNS, BAR_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA, RAW_SCHEMA
from barlake.session import estimated_bytes, work_folder

# Below this size, a layer filed by year is shuffled so that each year gets few files.
SMALL_LAYER = 16 * 1024 * 1024

DAY_PARTS = ["year", "month", "day"]
MONTH_PARTS = ["year", "month"]
_DAY_PART_FIELDS = [T.StructField(p, T.StringType()) for p in DAY_PARTS]
RAW_LAYER_SCHEMA = T.StructType(RAW_SCHEMA.fields + _DAY_PART_FIELDS)
BRONZE_LAYER_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("file_key", T.StringType())]
                                   + _DAY_PART_FIELDS)
SILVER_LAYER_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("year", T.IntegerType())])
GOLD_LAYER_SCHEMA = T.StructType(GOLD_SCHEMA.fields + [T.StructField("year", T.IntegerType())])
LANDINGS_SCHEMA = T.StructType(RAW_SCHEMA.fields + _DAY_PART_FIELDS[:2] + [T.StructField("batch", T.LongType())])
TOUCHED_SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("year", T.IntegerType()),
                               T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType()),
                               T.StructField("batch", T.LongType())])
COUNTS_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("value", T.StringType()),
                              T.StructField("rows", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("reason", T.StringType())]
                                 + _DAY_PART_FIELDS)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def partition_values(parts: DataFrame) -> list[tuple]:
    """The distinct partition values in ``parts`` (a list bounded by the calendar)."""
    return [tuple(r) for r in parts.distinct().collect()]


def in_partitions(columns: list[str], values: list[tuple]) -> Column:
    """A predicate on partition columns only, so the scan prunes to ``values``."""
    key = F.concat_ws("/", *[F.col(c).cast("string") for c in columns])
    return key.isin(["/".join(str(v) for v in row) for row in values])


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` once as a Parquet table in the shared folder and read it back.

    A reliable ``checkpoint`` would compute the plan twice (once to count,
    once to save); a written table is computed once, read column by column,
    and survives the loss of any executor.  The file system removes the table
    when the application ends.
    """
    spark = df.sparkSession
    path = work_folder(spark, "stage")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Lake:
    """A lake under ``root``.

    Filed by year, one file holds many tickers, which suits scans of all of
    them.  Filed ``by_ticker``, a ticker's history is read and replaced without
    touching the others, at the price of one small file per ticker and year.
    """

    spark: SparkSession
    root: str
    by_ticker: bool = False

    @property
    def history_parts(self) -> list[str]:
        return ["ticker", "year"] if self.by_ticker else ["year"]

    def layer(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -- reading --------------------------------------------------------

    def _read(self, name: str, schema: T.StructType, fmt: str, glob: str) -> DataFrame:
        path = self.layer(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("pathGlobFilter", glob).format(fmt).load(path)

    def raw(self) -> DataFrame:
        """Every raw record as stored, with its folder parts."""
        return self._read("raw", RAW_LAYER_SCHEMA, "json", "*.json")

    def raw_day(self, day) -> DataFrame:
        """Records filed under one day; partition filters prune the scan.

        A day with no files gives no rows, not an error.
        """
        y, m, d = f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"
        rows = self.raw().filter((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
        return rows.filter(is_data_file(F.col("file_key"))).select(*RAW_SCHEMA.fieldNames())

    def bronze(self) -> DataFrame:
        # A day whose records all fail typing holds one row without a ticker.
        return self._read("bronze", BRONZE_LAYER_SCHEMA, "parquet", "*.parquet").filter("ticker is not null")

    def silver(self, years: Sequence[int] | None = None) -> DataFrame:
        """Stored bars; with ``years``, only files of those years are read."""
        rows = self._filed("silver", SILVER_LAYER_SCHEMA)
        return (rows if years is None else rows.filter(F.col("year").isin(list(years)))).select(*BAR_COLUMNS)

    def gold(self) -> DataFrame:
        return self._filed("gold", GOLD_LAYER_SCHEMA).select(*GOLD_LAYER_SCHEMA.fieldNames())

    def _filed(self, name: str, schema: T.StructType) -> DataFrame:
        # A ticker's year that may have lost all its bars, or any year, holds a row without a date.
        return self._read(name, schema, "parquet", "*.parquet").filter("date is not null")

    def history(self) -> DataFrame:
        return self._read("history", SILVER_LAYER_SCHEMA, "parquet", "*.parquet").select(*BAR_COLUMNS)

    def landings(self) -> DataFrame:
        return self._read("landings", LANDINGS_SCHEMA, "parquet", "*.parquet")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA, "json", "*.json")

    # -- writing --------------------------------------------------------

    def _laid_out(self, df: DataFrame, parts: list[str], sort: list[str]) -> DataFrame:
        """Rows grouped for a partitioned write.

        A year is large: every task writes its share of each year where the
        rows lie, and only small data is shuffled to get fewer files.  A day is
        small, and there are thousands; an explicit task count keeps adaptive
        execution from writing all of them in one task.  It is the session's
        number of shuffle partitions, so that tasks don't grow with the data.
        """
        if parts == ["year"]:
            size = estimated_bytes(df)
            spread = df if size is None or size > SMALL_LAYER else df.hint("rebalance", *parts)
            return spread.sortWithinPartitions(*parts, *sort)
        n = max(self.spark.sparkContext.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        by = ["ticker"] if "ticker" in parts else parts
        return df.repartition(n, *by).sortWithinPartitions(*parts, *[c for c in sort if c not in parts])

    def _replace(self, df: DataFrame, name: str, parts: list[str], fmt: str = "parquet") -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).format(fmt).save(self.layer(name)))

    def land_raw(self, records: DataFrame, replace: bool = False) -> DataFrame:
        """Land raw records; the latest landing of a key replaces earlier ones.

        With ``replace``, the records given replace stored ones of the same key
        whatever their times are.

        Only the days the records touch are rewritten: their stored records
        are merged with the new ones, the latest landing per key kept, and
        those day partitions replaced.  Returns the keys written.
        """
        fresh = records.select(*RAW_SCHEMA.fieldNames()).withColumns(day_parts_of_key())
        days = partition_values(fresh.select(*DAY_PARTS))
        stored = self.raw().filter(in_partitions(DAY_PARTS, days))
        if replace:
            stored = stored.join(fresh.select("file_key").distinct(), "file_key", "left_anti")
        merged = current_raw(stored.unionByName(fresh)).select(*RAW_LAYER_SCHEMA.fieldNames())
        merged = materialize(merged)
        self._replace(self._laid_out(merged, DAY_PARTS, ["file_key"]), "raw", DAY_PARTS,
                      "json")
        return fresh.select("file_key").distinct()

    def replace_bronze(self, batch: DataFrame, together: bool = False) -> None:
        """Replace the bronze day partitions the batch's records are filed under.

        With ``together``, a day's rows lie together already and are written from there.
        """
        rows = batch.select(*BAR_COLUMNS, "file_key").withColumns(day_parts_of_key())
        sort = ["ticker", "date"]
        self._replace(rows.sortWithinPartitions(*DAY_PARTS, *sort) if together else self._laid_out(rows, DAY_PARTS, sort),
                      "bronze", DAY_PARTS)

    def quarantine_records(self, rejected: DataFrame) -> None:
        rows = rejected.select(*RAW_SCHEMA.fieldNames(), "reason").withColumns(day_parts_of_key())
        self._replace(self._laid_out(rows, DAY_PARTS, ["file_key"]), "quarantine",
                      DAY_PARTS, "json")

    def append_silver(self, rows: DataFrame) -> None:
        """Add bars new to silver under the year of their date."""
        out = rows.select(*BAR_COLUMNS).withColumn("year", F.year("date"))
        (self._laid_out(out, self.history_parts, ["ticker", "date"])
         .write.mode("append").partitionBy(*self.history_parts).parquet(self.layer("silver")))

    def replace_silver(self, rows: DataFrame, emptied: DataFrame | None = None) -> None:
        """Replace the silver partitions present in ``rows``; ``emptied`` names others (``ticker``, ``year``) to clear."""
        self._replace_history("silver", rows.select(*BAR_COLUMNS), emptied)

    def replace_gold(self, rows: DataFrame, emptied: DataFrame | None = None) -> None:
        """Replace the gold partitions present in ``rows``; ``emptied`` names others (``ticker``, ``year``) to clear."""
        self._replace_history("gold", rows.select(*GOLD_COLUMNS), emptied)

    def note_touched(self, bars: DataFrame, batch_id: int) -> DataFrame:
        """Note the ``ticker``, ``year``, ``first_date`` and ``last_date`` of ``bars`` for a batch, and return all noted for it so far."""
        noted = self._read("touched", TOUCHED_SCHEMA, "parquet", "*.parquet").filter(F.col("batch") == batch_id)
        fresh = bars.select("ticker", F.year("date").alias("year"), F.col("date").alias("first_date"), F.col("date").alias("last_date"))
        touched = materialize(noted.select(*fresh.columns).unionByName(fresh).groupBy("ticker", "year")
                              .agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))
        self._replace(touched.withColumn("batch", F.lit(batch_id).cast("long")), "touched", ["batch"])
        return touched

    def _replace_history(self, name: str, rows: DataFrame, emptied: DataFrame | None) -> None:
        out = rows.withColumn("year", F.year("date"))
        if emptied is not None:
            # Overwriting only touches partitions that get a row.  Each of these gets one without a date, as finding out
            # which are left without any would compute the rows twice.
            out = out.unionByName(emptied.select("ticker", "year"), allowMissingColumns=True)
        self._replace(self._laid_out(out, self.history_parts, ["ticker", "date"]), name, self.history_parts)

    def replace_tickers(self, silver: DataFrame) -> None:
        """Replace the whole stored history of the tickers in ``silver``, years that it no longer has included."""
        years = silver.select("ticker", F.year("date").alias("year")).distinct()
        stored = self.silver().select("ticker", F.year("date").alias("year")).distinct()
        gone = stored.join(years.select("ticker").distinct(), "ticker", "left_semi").join(years, ["ticker", "year"], "left_anti")
        self.replace_silver(silver, materialize(gone))

    def replace_history(self, rows: DataFrame) -> None:
        out = rows.select(*BAR_COLUMNS).withColumn("year", F.year("date"))
        self._replace(self._laid_out(out, ["year"], ["ticker", "date"]), "history", ["year"])

    def record_landings(self, records: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch's raw records under their day and batch.

        Rewriting the same batch replaces only its own partitions, so a
        retried batch is recorded once.
        """
        rows = (records.select(*RAW_SCHEMA.fieldNames()).withColumns(day_parts_of_key())
                .withColumn("batch", F.lit(batch_id).cast("long")))
        self._replace(self._laid_out(rows, MONTH_PARTS, ["file_key"]), "landings",
                      MONTH_PARTS + ["batch"])

    def replace_report(self, name: str, rows: DataFrame, date: Column | str = "date", count_by: str | None = None,
                       counted: Sequence[str] = ()) -> DataFrame:
        """Store ``rows`` under ``name`` by the year of ``date`` and read them back.

        The rows for each value in ``counted`` of the column ``count_by`` are
        counted while they are written, and the counts kept beside the report.
        """
        seen = Observation(name) if counted else None
        out = rows.withColumn("_year", F.coalesce(F.year(date), F.lit(0)))
        if seen is not None:
            out = out.observe(seen, *[F.count_if(F.col(count_by) == v).alias(v) for v in counted])
        self._replace(out, name, ["_year"])
        if seen is not None:
            counts = self.spark.createDataFrame([(name, k, seen.get[k]) for k in counted], COUNTS_SCHEMA)
            self._replace(counts.coalesce(1), "counts", ["report"])
        stored = T.StructType([*rows.schema.fields, T.StructField("_year", T.IntegerType())])
        return self._read(name, stored, "parquet", "*.parquet").select(*rows.columns)

    def counts(self, report: str) -> dict[str, int]:
        """How many rows of each kind ``report`` had when it was last written."""
        rows = self._read("counts", COUNTS_SCHEMA, "parquet", "*.parquet").filter(F.col("report") == report)
        return {r.value: r.rows for r in rows.collect()}


def day_parts_of_key() -> dict:
    y, m, d = partition_parts(folder_date(F.col("file_key")))
    return {"year": F.format_string("%04d", y), "month": m, "day": d}


def replace_files(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, then show its part files in ``path`` in place of earlier ones.

    Nothing is deleted: earlier part files move to a folder whose name begins
    with ``_``, which readers pass over.  A write that fails changes nothing.
    """
    name = uuid.uuid4().hex[:12]
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root, staged, old = folder(path), folder(path, f"_new-{name}"), folder(path, f"_replaced-{name}")
    write(staged.toString())
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source, target) -> None:
        for status in fs.listStatus(source):
            if status.isFile() and status.getPath().getName().startswith("part-"):
                if not fs.rename(status.getPath(), folder(target, status.getPath().getName())):
                    raise OSError(f"can't move {status.getPath()} to {target}")

    fs.mkdirs(old)
    move(root, old)
    move(staged, root)


def write_csv_gz(df: DataFrame, path: str) -> None:
    """Gzip-compressed UTF-8 CSV with one header line, replacing what an earlier write left in ``path``.

    NULL is written as an empty field and an empty string as ``""``; white
    space around text is kept.  Fields with commas, quotes or line breaks are
    quoted and quotes doubled, as common CSV readers expect.
    """
    out = (df.write.mode("errorifexists").option("header", True).option("compression", "gzip").option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("encoding", "UTF-8").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    replace_files(df.sparkSession, path, out.csv)


def read_csv_gz(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``write_csv_gz`` last wrote to ``path``."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("pathGlobFilter", "*.csv.gz").option("nullValue", "\u0000").option("emptyValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
