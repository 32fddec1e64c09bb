"""Streaming insert of landed transactions by content hash.

Landed transaction files are read as a file stream.  Each micro-batch is
typed and checked exactly as the batch transaction load does.  Rows
failing a rule go to the batch's folder of the quarantine with their
reason; every valid row goes to the batch's folder of the transaction log.
Nothing in a batch reads earlier batches, so a batch costs only its own
rows however long the log grows.

The fact table is the log reduced to one row per hash, the earliest landed
row winning; the rows it leaves out are the duplicates, which go to a quarantine
folder of their own at the end of each run.  So:

* rows already loaded are never changed by a later batch (a later batch
  has later landing dates);
* a replayed batch rewrites its own folders and is never applied twice,
  and the checkpoint makes a restart resume after the last committed batch;
* a row landing over a year late is still loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.operators import facts

FACT_COLUMNS = ("transaction_hash", "investor_id", "scheme_code", "transaction_date", "transaction_type",
                "amount", "first_batch_date")
RAW_COLUMNS = ("raw_investor_id", "raw_scheme_code", "raw_transaction_date", "raw_amount",
               "raw_transaction_type")


def split_batch(batch: DataFrame, dim_fund: DataFrame, calendar):
    """(valid rows, rule-rejected rows) of one micro-batch."""
    cand = facts.transaction_candidates(batch, dim_fund, calendar)
    valid = cand.where(F.col("reason").isNull()).select(
        "batch_date", "__rid", "investor_id", "scheme_code", "transaction_date",
        "transaction_type", "amount", "units", "nav_at_transaction", *RAW_COLUMNS)
    rejected = facts.quarantine_rows(cand.where(F.col("reason").isNotNull()), F.col("reason"))
    return valid, rejected


def _log(spark: SparkSession, log_dir: str) -> DataFrame:
    # The batch id joins the tie-break, so "first" is stable across re-reads.
    return spark.read.parquet(log_dir).withColumn("__rid", F.struct("batch", "__rid")).withColumn("reason", F.lit(None).cast("string"))


def current_transactions(spark: SparkSession, log_dir: str, repeated: DataFrame | None = None) -> DataFrame:
    """One fact row per hash; the earliest landed row wins."""
    return facts.with_hash(facts.fact_transactions(_log(spark, log_dir), repeated)).select(*FACT_COLUMNS)


def duplicate_rows(spark: SparkSession, log_dir: str, repeated: DataFrame | None = None) -> DataFrame:
    """Valid landed rows that lost to an earlier row with the same hash, as quarantine rows."""
    return facts.rejected_transactions(_log(spark, log_dir), repeated)


def run_transaction_stream(spark: SparkSession, landing_dir: str, schema: StructType, dim_fund: DataFrame,
                           calendar, log_dir: str, reject_dir: str, checkpoint_dir: str,
                           files_per_trigger: int = 8) -> DataFrame:
    """Process every transaction file landed so far (``availableNow``); return the fact rows."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:010d}"
        valid, rejected = split_batch(batch, dim_fund, calendar)
        # Both folders are rewritten whole when a batch is replayed after a crash.
        rejected.write.mode("overwrite").parquet(f"{reject_dir}/{name}")
        valid.write.mode("overwrite").parquet(f"{log_dir}/{name}")

    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(landing_dir)
             .writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    repeated = facts.repeated_marks(_log(spark, log_dir))
    duplicate_rows(spark, log_dir, repeated).write.mode("overwrite").parquet(f"{reject_dir}/batch=duplicates")
    return current_transactions(spark, log_dir, repeated)
