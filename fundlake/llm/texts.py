"""Run a function over whole texts, one Arrow batch at a time, in Spark's own tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows, and about as many bytes, that are worked on at once, so that a run of very long texts stays small in memory.
SLICE_ROWS = 1000
SLICE_BYTES = 4_000_000
#: Longer texts are cut into blocks of about this size where an operator can work on one after the other.
BLOCK_BYTES = 1 << 20
BLANK = re.compile(rb"[\t-\r ]")


def utf8(column: Column | str = "text") -> Column:
    """The column's text as UTF-8 bytes; a null text counts as an empty one."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("binary"), F.lit(b""))


def values(column: pa.Array) -> list:
    """The values of a column. Lists of numbers come as numpy arrays, which takes no Python object a number."""
    if not isinstance(column, pa.ListArray | pa.LargeListArray):
        return column.to_pylist()
    numbers = column.values.to_numpy(zero_copy_only=False)
    return [numbers[begin:end] for begin, end in pairwise(column.offsets.to_numpy())]


def map_texts(rows: DataFrame, fields: dict[str, str], setup: Callable[[], Callable[[list], list[tuple]]],
              read: str = "text") -> DataFrame:
    """Replace the column ``read`` of ``rows`` by new columns computed from it.

    ``setup`` runs once per task and returns a function from a list of values to a list of
    tuples in the order of ``fields`` (name to type). ``values`` makes that list. All other columns of
    ``rows`` pass through.
    """
    kept = [c for c in rows.columns if c != read]
    made = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in fields.items()))
    schema = T.StructType([*(rows.schema[c] for c in kept), *made.fields])
    kinds = [to_arrow_type(field.dataType) for field in made.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        for whole in batches:
            rows = max(1, min(SLICE_ROWS, SLICE_BYTES * whole.num_rows // max(whole.nbytes, 1)))
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                columns = zip(*work(values(batch.column(read))), strict=True)
                arrays = [batch.column(c) for c in kept] + [pa.array(v, k) for v, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *fields])

    return rows.mapInArrow(run, schema)


def documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the text as bytes, which is all that an operator on single texts reads."""
    return docs.select(*keep, utf8().alias("text"))


def rows_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column | str) -> DataFrame:
    """The rows of ``docs``, unchanged, for which the columns that ``judge`` finds meet a condition.

    Rows are judged where they stand: no key is joined, so null and repeated ids and clashing names do no harm.
    """
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return judge(whole).where(condition).select("row.*")


def each(one: Callable[[bytes], tuple]) -> Callable[[list], list[tuple]]:
    """A batch function that applies ``one`` to every value."""
    return lambda values: [one(v) for v in values]


def blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """A text in blocks that end with white space, so that no word is cut. Only a word that long makes a block longer."""
    at = 0
    while at < len(text):
        blank = BLANK.search(text, at + size)
        end = blank.end() if blank else len(text)
        yield text[at:end]
        at = end


def totals(rows: DataFrame, counted: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all rows of an array of whole numbers that ``counted`` makes of each batch.

    Every task adds up its own batches first. The array has one length whatever the data, so only that much reaches the
    driver. No rows give an empty array.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = counted(batch).astype(np.int64)
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "n"])

    sums = rows.mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    return np.array([n for _, n in sorted(sums)], np.int64)
