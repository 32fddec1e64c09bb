"""Streaming upsert of landed NAV history chunks.

Landed chunk files are read as a file stream.  Each micro-batch keeps, per
(trimmed scheme_code, date), its positive-NAV row with the greatest
(chunk_id, row_pos), and writes those rows to its own folder of the NAV
log, named by the batch id.  The current table is the log reduced the same
way, so:

* a later chunk overwrites a stored NAV, whenever it arrives;
* a zero or negative NAV is never stored and never deletes a stored value;
* corrections to old dates apply (there is no late-data cutoff);
* a replayed batch rewrites its own folder, so it is never applied twice,
  and the checkpoint makes a restart resume after the last committed batch.

Writing a batch costs only the batch; the log is compacted by
:func:`compact_nav_log` when reads get slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.functions.text import strip_ws

LOG_COLUMNS = ("scheme_code", "date", "nav", "chunk_id", "row_pos")


def _latest_positive(rows: DataFrame) -> DataFrame:
    """Per scheme-day, the positive-NAV row of the greatest (chunk_id, row_pos)."""
    best = (rows.where(F.col("nav") > 0)
            .groupBy("scheme_code", "date")
            .agg(F.max(F.struct("chunk_id", "row_pos", "nav")).alias("p")))
    return best.select("scheme_code", "date", F.col("p.nav").alias("nav"),
                       F.col("p.chunk_id").alias("chunk_id"), F.col("p.row_pos").alias("row_pos"))


def nav_batch_rows(batch: DataFrame) -> DataFrame:
    """The rows one micro-batch contributes to the NAV log."""
    rows = batch.select(strip_ws("scheme_code").alias("scheme_code"), "date", "nav",
                        F.col("chunk_id").cast("long").alias("chunk_id"), "row_pos")
    return _latest_positive(rows)


def current_nav(spark: SparkSession, log_dir: str) -> DataFrame:
    """``(scheme_code, date, nav, chunk_id)``: the stored NAV of every scheme-day."""
    log = spark.read.parquet(log_dir).select(*LOG_COLUMNS)
    return _latest_positive(log).select("scheme_code", "date", "nav", "chunk_id")


def run_nav_stream(spark: SparkSession, landing_dir: str, schema: StructType, log_dir: str,
                   checkpoint_dir: str, files_per_trigger: int = 16) -> DataFrame:
    """Process every chunk file landed so far (``availableNow``) and return the current NAVs."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        (nav_batch_rows(batch).write.mode("overwrite")
         .parquet(f"{log_dir}/batch={batch_id:010d}"))

    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(landing_dir)
             .writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_nav(spark, log_dir)


def compact_nav_log(spark: SparkSession, log_dir: str, compact_dir: str) -> DataFrame:
    """Write the reduced log to ``compact_dir`` (a new folder) and return it."""
    current = spark.read.parquet(log_dir).select(*LOG_COLUMNS)
    _latest_positive(current).write.mode("errorifexists").parquet(f"{compact_dir}/batch=0000000000")
    return current_nav(spark, compact_dir)
