"""From raw documents to token ids: five stages, each written as Parquet before the next one reads it.

Toxic documents, documents of poor quality, near-duplicates and documents that hold benchmark passages are
dropped in turn; what is left is encoded. All stages but the last return the columns of their input, unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.bpe_tree import encode_texts
from fundlake.llm.compression_bands import compression_bands
from fundlake.llm.qgram_overlap import benchmark_overlaps
from fundlake.llm.queries import held_out, table, tokenizer
from fundlake.llm.simhash_index import one_of_each_group
from fundlake.llm.texts import rows_where
from fundlake.llm.toxic_sentences import toxic_sentences, train
from fundlake.session import written


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = train(docs, table(spark, sf_dir, "labels"), usable=~held_out())
    return rows_where(docs, lambda rows: toxic_sentences(rows, model, keep=("row",)), "score < 0.5")


def sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rows_where(docs, lambda rows: compression_bands(rows, keep=("row",)), "kept")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows that share this id one stays, and so does one row of a group without any id.
    """
    return one_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = table(spark, sf_dir, "benchmark")
    return rows_where(docs, lambda rows: benchmark_overlaps(rows, benchmark, keep=("row",)), F.size("matches") == 0)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every document."""
    return encode_texts(docs, tokenizer("byte_bpe_50k"))


STAGES = [
    ("toxicity", harmless),
    ("quality rules", sound),
    ("near-duplicates", distinct_texts),
    ("benchmark decontamination", uncontaminated),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
