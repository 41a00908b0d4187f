"""The pipeline's stages, on made-up documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_documents_of_four_fifths_similarity_are_near_duplicates(spark, sf001):
    base = [f"w{k}" for k in range(104)]
    # Of 100 shingles the second shares 90 with the first (0.82), the third 88 (0.79).
    rows = [(k, " ".join([*base[: 104 - n], *(f"x{k}y{j}" for j in range(n))]), "en") for k, n in ((1, 0), (2, 10), (3, 12))]
    left = corpus_pipeline.deduplicate_documents(spark, spark.createDataFrame(rows, SCHEMA), sf001)
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]


def test_null_and_repeated_ids(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy("item_id").first()["text"]
    copy, clean = "one two three four five six seven", "another text that has nothing to hide"

    def left(stage, *rows):
        docs = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)
        return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, sf001).collect()), key=str)

    assert left(corpus_pipeline.identify_languages, (None, "12 !"), (None, None), (1, "12 !"), (1, clean), (None, copy)) == [(1, clean), (None, copy)]
    assert left(corpus_pipeline.decontaminate, (None, item), (1, item), (1, clean), (None, None)) == [(1, clean), (None, None)]
    assert left(corpus_pipeline.deduplicate_documents, (None, copy), (7, copy), (7, copy), (7, clean), (None, item), (None, item)) == sorted([(7, clean), (7, copy), (None, item)], key=str)
