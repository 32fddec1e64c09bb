"""Text operators applied to whole tables of a folder, with production parameters.

Every function takes ``(spark, folder)``, reads ``folder/<table>.parquet`` and returns a DataFrame. Tokenizer files are
read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.bpe_tree import decode_ids, encode_texts
from fundlake.llm.compression_bands import compression_bands
from fundlake.llm.licence_automaton import licence_spans
from fundlake.llm.qgram_overlap import benchmark_overlaps
from fundlake.llm.ring_shards import ring_shards
from fundlake.llm.simhash_index import simhash_groups
from fundlake.llm.target_sampling import target_sample
from fundlake.llm.token_counts import token_counts
from fundlake.llm.token_records import read_records, records_folder, write_records
from fundlake.llm.toxic_sentences import toxic_sentences, train
from fundlake.llm.url_templates import url_templates
from fundlake.llm.vector_codes import codebooks_digest, label_errors, vector_codes
from fundlake.session import written

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 40
#: One document in this many is held out from training.
FOLDS = 5
END_ID = 2
#: Percentage of the documents that is drawn for a target corpus.
DRAWN = 25
#: Tokens that fit into the training context.
CONTEXT = 2048
#: Share of symbols in a page's source from which the page counts as a bad one.
JUNK = 0.04


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(encoding="utf-8")


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules for hosts and by the path templates of its host.

    A page is labelled good unless its source is full of symbols that prose doesn't have.
    """
    marks = F.length("html") - F.length(F.translate("html", "#*$%", ""))
    return url_templates(table(spark, folder, "pages"), URL_RULES, good=marks < JUNK * F.length("html"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that has seen no label of the documents held out."""
    docs = table(spark, folder, "documents")
    model = train(docs, table(spark, folder, "labels"), usable=~held_out())
    return toxic_sentences(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents as binary records in order of their ids, and account for them from the files."""
    definition, out = tokenizer("word_bpe_49k"), records_folder(spark)
    manifest = write_records(table(spark, folder, "documents"), definition, out, END_ID)
    return read_records(manifest, out, definition, END_ID).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    definition = tokenizer("byte_bpe_50k")
    decoded = decode_ids(encode_texts(table(spark, folder, "documents"), definition), definition)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    return licence_spans(table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document, with as many documents in each shard."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return ring_shards(rows, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a passage of the benchmark, with the item it comes from."""
    found = benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and compression ratios of every document, and whether it is fit for training."""
    return compression_bands(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "outside")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How like the benchmark every document is, and the rank of those drawn for training."""
    return target_sample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), DRAWN)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding with its error, the error of its label and a digest of the codebooks."""
    codes, codebooks = vector_codes(table(spark, folder, "embeddings"))
    return label_errors(written(codes, "vector-codes")).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def context_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it is longer than the training context."""
    return token_counts(table(spark, folder, "documents"), tokenizer("word_bpe_49k"), CONTEXT)
