"""Token sequences as length-delimited binary records with checksums, beside an index of offsets.

Every shard is a data file and an index file. A record is its payload's length (8 bytes, little-endian),
the masked CRC-32 of those 8 bytes (4), the payload, and the masked CRC-32 of the payload (4). The payload
is the token ids as little-endian integers of 2 bytes, or 4 where the vocabulary needs them. The index has
a fixed-size entry per record, so that a training job can read records in any order without a scan.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.texts import SLICE_ROWS, utf8
from fundlake.llm.vocabulary import WORD, Pieces, loaded, words_of
from fundlake.session import run_dir, written

#: An index entry: where the record begins, how many tokens it has, and the document's id, if any.
ENTRY = np.dtype([("offset", "<u8"), ("n_tokens", "<u4"), ("has_id", "<u4"), ("doc_id", "<i8")])
#: About as many bytes of text are encoded at once. More would share more words, but take about ten times as much memory.
ENCODED_BYTES = 12_000_000


@lru_cache(maxsize=2)
def pieces_of(definition: str, size: str) -> Pieces:
    """The tokens of words seen so far, kept once per Python process. Its last token closes every word."""
    return Pieces(loaded(definition), size, str.isalpha, " ", "</w>", begins=False, most=1_000_000)


class BadRecord(ValueError):
    """A record whose length or content doesn't match its checksum."""


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """A payload as one record."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def payload_at(data: bytes | memoryview, offset: int) -> bytes:
    """The checked payload of the record that begins at ``offset``."""
    size = bytes(data[offset : offset + 8])
    if len(size) < 8 or struct.unpack("<I", data[offset + 8 : offset + 12])[0] != masked(size):
        raise BadRecord(f"damaged length at byte {offset}")
    begin = offset + 12
    end = begin + struct.unpack("<Q", size)[0]
    payload = bytes(data[begin:end])
    if struct.unpack("<I", data[end : end + 4])[0] != masked(payload):
        raise BadRecord(f"damaged record at byte {offset}")
    return payload


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", folder) if ":" in folder else os.path.abspath(folder))


def write_records(docs: DataFrame, definition: str, folder: str, end_id: int, shards: int | None = None) -> DataFrame:
    """Encode every whole text and write the records in ascending ``doc_id`` order below ``folder``.

    ``definition`` is the content of a tokenizer's JSON file that drops white space; ``end_id`` closes every
    document. ``folder`` must be shared by all executors. Returns the manifest, in order: ``shard`` (file
    name), ``docs``, ``tokens`` and ``start`` (tokens in all shards before it).

    A null or empty text gives a record with the end id alone. Rows without ``doc_id`` come first. Rows with
    equal ``doc_id`` all stay, in the order of the input, and may spread over shards. A task that runs
    twice writes the same bytes under another name and then takes the final name.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = "<u2" if max(loaded(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    ordered = (docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
               .withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange(shards, "doc_id", "row").sortWithinPartitions("doc_id", "row"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = pieces_of(definition, size), np.array([end_id], size).tobytes()
        store, path = opened(folder)
        context = TaskContext.get()
        name = f"tokens-{context.partitionId():06d}"
        own = f"{path}/{name}.{context.taskAttemptId()}"
        entries, offset = [], 0
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{own}.bin") as out:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = max(1, ENCODED_BYTES * batch.num_rows // max(batch.nbytes, 1))
                for at in range(0, batch.num_rows, rows):
                    encoded = pieces.encode_all(words_of(batch.column("text").slice(at, rows)))
                    for doc_id, packed in zip(ids[at : at + rows], encoded, strict=True):
                        payload = packed + end
                        entries.append((offset, len(payload) // len(end), doc_id is not None, doc_id or 0))
                        offset += out.write(framed(payload))
        index = np.array(entries, ENTRY)
        if entries:
            with store.open_output_stream(f"{own}.idx") as out:
                out.write(index.tobytes())
            for kind in ("idx", "bin"):
                store.move(f"{own}.{kind}", f"{path}/{name}.{kind}")
            yield pa.RecordBatch.from_pydict({"shard": [name], "docs": [len(index)], "tokens": [int(index["n_tokens"].sum())]})
        else:
            store.delete_file(f"{own}.bin")

    manifest = written(ordered.mapInArrow(write, "shard string, docs long, tokens long"), "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_records(manifest: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Every record of the shards in ``manifest``, with its checksums verified.

    Returns ``doc_id``, ``start`` (tokens in all records before it), ``n_tokens`` and ``ids`` (the token ids
    as packed little-endian integers of 4 bytes). A damaged record ends the job with an error.
    """
    size = "<u2" if max(loaded(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        for batch in batches:
            for shard, start in zip(batch.column("shard").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_stream(f"{path}/{shard}.idx") as index_file:
                    index = np.frombuffer(index_file.read(), ENTRY)
                starts = start + np.cumsum(index["n_tokens"], dtype=np.int64) - index["n_tokens"]
                with store.open_input_file(f"{path}/{shard}.bin") as data:
                    total = data.size()
                    for at in range(0, len(index), SLICE_ROWS):
                        some = index[at : at + SLICE_ROWS]
                        begin = int(some["offset"][0])
                        end = int(index["offset"][at + SLICE_ROWS]) if at + SLICE_ROWS < len(index) else total
                        block = memoryview(data.read_at(end - begin, begin))
                        ids = [np.frombuffer(payload_at(block, int(o) - begin), size).astype("<u4").tobytes() for o in some["offset"]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(some["doc_id"], mask=some["has_id"] == 0), pa.array(starts[at : at + SLICE_ROWS]),
                             pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"])

    # A row per shard: deal them out singly, so that shards are read in parallel.
    return (manifest.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def records_folder(spark: SparkSession) -> str:
    """A new folder for records below the session's shared folder, as a URI that every executor resolves alike."""
    path = spark._jvm.org.apache.hadoop.fs.Path(run_dir(spark, "token-records"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
