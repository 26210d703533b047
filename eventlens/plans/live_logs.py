"""Load access log files into a request table as they appear in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.parsing import ACCESS_COLUMNS, access_log_fields
from eventlens.functions.times import utc_day
from eventlens.plans.imports import reject_unusual_years
from eventlens.sources.growing import GrowingTable
from eventlens.sources.tables import read_lines

REQUESTS = "day date, ip string, user_id string, event_time timestamp, method string, url string"


def request_table(spark: SparkSession, out: str) -> GrowingTable:
    return GrowingTable(spark, f"{out}/requests", REQUESTS, sort_by="day")


def reject_table(spark: SparkSession, out: str) -> GrowingTable:
    return GrowingTable(spark, f"{out}/rejects", "value string, reason string")


def follow_log_folder(spark: SparkSession, log_folder: str, out: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Load the log files in ``log_folder``, and those that appear later, until the returned query is stopped.

    Valid lines go to the table of ``request_table(spark, out)``, all others with their text and a reason to that of
    ``reject_table(spark, out)``. Both can be read at any time and hold each line of each file exactly
    once, also if the query is stopped and started again with the same ``out``.
    """
    requests, rejects = request_table(spark, out), reject_table(spark, out)

    def load(lines: DataFrame, batch: int) -> None:
        parsed = reject_unusual_years(lines.select("value", *access_log_fields("value"))).persist()
        try:
            requests.append(parsed.where("reason IS NULL").select(utc_day("event_time").alias("day"), *ACCESS_COLUMNS), batch)
            rejects.append(parsed.where("reason IS NOT NULL").select("value", "reason"), batch)
        finally:
            parsed.unpersist()

    lines = read_lines(spark, log_folder, stream=True, files_per_batch=files_per_batch)
    return lines.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(load).start()
