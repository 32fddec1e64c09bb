"""The whole way from documents to token ids, on documents made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from fundlake.llm.queries import table


def test_each_stage_drops_its_own_cases_and_the_rest_is_encoded(spark, tmp_path):
    pick = random.Random(21)
    words = ["".join(pick.choices("aeionrstlmd", k=pick.randint(2, 9))) for _ in range(200)]
    prose = lambda n=400: ". ".join(" ".join(pick.choices(words, k=10)) for _ in range(n // 10)) + "."
    clean = {i: prose() for i in range(30)}
    passage = prose(60)
    bad = {200: "too short", 201: "buy this now " * 60, 202: clean[3], 203: clean[4].upper(), 204: f"{prose()} {passage} {prose()}", 205: None}
    rude = {i: f"{prose()} What a zork you are. {prose(50)}" for i in range(300, 420)}
    rows = [(i, t, "x") for i, t in [*clean.items(), *bad.items(), *rude.items()]]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 300)) for i in [*clean, *rude]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path)).cache()
        assert after.columns == docs.columns
        left.append({r.doc_id for r in docs.select("doc_id").exceptAll(after.select("doc_id")).collect()})
        docs = after
    assert left == [set(rude), {200, 201, 205}, {202, 203}, {204}]
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in out.where(F.size("ids") > 50).collect()) == sorted(clean)
