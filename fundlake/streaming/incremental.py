"""The daily incremental load: newly landed files into dimensions, then facts.

Each landed source is a folder of Parquet files.  A manifest table in the
store records every file already loaded.  A run:

1. lists each source folder (file names and sizes only) and keeps the files
   not in the manifest;
2. waits, returning ``ready = false``, until each required input (feed
   lines, quotes and transactions) has a new file that holds rows;
3. builds the warehouse layers from the new files (reference lists such as
   tickers and investor attributes are read whole) and merges them into the
   stored tables, dimensions before facts, with stable surrogate keys;
4. appends the loaded files to the manifest.

Every merge is an upsert or an insert of unseen hashes, so a run repeated
after a failure between steps 3 and 4 changes nothing more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.config import Params
from fundlake.operators.merge import stored_table
from fundlake.plans.loads import StarStore
from fundlake.plans.warehouse import Warehouse

REQUIRED_INPUTS = ("feed_lines", "price_quotes", "fund_txns")
INCREMENTAL_INPUTS = ("feed_lines", "feed_nav", "price_quotes", "fund_txns")
REFERENCE_INPUTS = ("quote_tickers", "investor_attrs")


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """``(path, bytes)`` of the data files below ``folder`` (metadata only)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


def incremental_load(spark: SparkSession, landing: dict[str, str], store_root: str,
                     params: Params | None = None,
                     run_date: dt.date | None = None) -> DataFrame:
    """Load the files landed since the last run; returns ``(table_name, row_count, ready)``."""
    manifest = f"{store_root.rstrip('/')}/load_manifest"
    loaded = stored_table(spark, manifest)
    # One row per loaded file: bounded by the file count.
    seen = set() if loaded is None else {r[0] for r in loaded.select("path").collect()}
    new = {name: [(p, n) for p, n in list_files(spark, landing[name]) if p not in seen]
           for name in INCREMENTAL_INPUTS}
    ready = all(new[name] and spark.read.parquet(*[p for p, _ in new[name]]).take(1) for name in REQUIRED_INPUTS)
    store = StarStore(spark, store_root)
    if not ready:
        return store.counts().withColumn("ready", F.lit(False))
    frames = {}
    for name in INCREMENTAL_INPUTS:
        full = spark.read.parquet(landing[name])
        paths = [p for p, _ in new[name]]
        if paths:
            frames[name] = spark.read.schema(full.schema).parquet(*paths)
        else:
            frames[name] = spark.createDataFrame([], full.schema)
    for name in REFERENCE_INPUTS:
        frames[name] = spark.read.parquet(landing[name])
    counts = store.load(Warehouse.of(spark, frames, params))
    stamp = run_date or dt.date.today()
    rows = [(p, n, name, stamp) for name in INCREMENTAL_INPUTS for p, n in new[name]]
    batch = spark.createDataFrame(rows, "path string, bytes long, source string, run_date date")
    batch.write.mode("append").partitionBy("run_date").parquet(manifest)
    return counts.withColumn("ready", F.lit(True))
