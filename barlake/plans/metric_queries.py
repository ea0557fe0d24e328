"""Alarm queries over the metrics the jobs emit.

The ``*_SQL`` constants state the same results in SQL over the input tables
(DuckDB dialect, UTC session); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import alarms
from barlake.sources.tables import table

# Errors summed per job over epoch-aligned five-minute windows, copies once.
ERROR_ALARM_SQL = """
WITH e AS (SELECT DISTINCT job, metric, ts, value FROM run_events WHERE metric = 'Errors' AND value IS NOT NULL),
w AS (SELECT job, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start,
             value FROM e)
SELECT job, window_start, window_start + INTERVAL 300 SECOND AS window_end, sum(value) AS errors
FROM w GROUP BY job, window_start HAVING sum(value) >= 1
"""

# The largest estimated charge per job and UTC day, when above 10.
DAILY_MAX_ALARM_SQL = """
SELECT job, CAST(timezone('UTC', ts) AS DATE) AS day, max(value) AS max_value
FROM run_events WHERE metric = 'EstimatedCharges' AND value IS NOT NULL
GROUP BY 1, 2 HAVING max(value) > 10
"""


def error_alarm(spark: SparkSession, folder: str) -> DataFrame:
    return alarms.error_alarm(table(spark, folder, "run_events"))


def daily_max_alarm(spark: SparkSession, folder: str) -> DataFrame:
    return alarms.daily_max_alarm(table(spark, folder, "run_events"))
