from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("vocabularies")

FOOTER = generate_prose("footer", 15)
CLEAN = range(400)
JUNK = range(1000, 1060)
EXACT_COPY, REFLOWED_COPY = 2000, 2001


def test_each_stage_removes_expected_documents_and_clean_documents_are_packed(
    spark, tmp_path
):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (
                doc_id,
                generate_prose(doc_id, 40 + doc_id % 50)
                + f"\n{FOOTER}" * (doc_id % 3 == 0),
            )
            for doc_id in CLEAN
        ),
        # Deliberately corrupted text.
        *((doc_id, " | ".join(generate_prose(doc_id).split())) for doc_id in JUNK),
        (EXACT_COPY, generate_prose(1, 41)),
        (REFLOWED_COPY, generate_prose(2, 42).replace(" ", "  ")),
    ]
    langs = [None if i % 7 == 0 else "en" for i in range(len(documents))]
    docs_df = make_documents_df(
        spark, documents, lang=langs, source=[None] * len(documents)
    )
    docs_df = docs_df.withColumn("n_chars", lit(0).cast("long"))
    docs_df = with_conflicting_columns(
        docs_df, "score features row document runs fingerprint task"
    )
    spark.range(0, len(CLEAN), 2).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    ).write.parquet(str(tmp_path / "labels.parquet"))

    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs_df.dtypes == input_dtypes
        outputs[name] = {row.doc_id: row for row in docs_df.collect()}

    assert not {9001, 9002, 9003, 9004} & set(outputs["language_id"]) and set(
        JUNK
    ) <= set(outputs["language_id"])
    assert (
        not set(JUNK) & set(outputs["quality_classifier"])
        and EXACT_COPY in outputs["quality_classifier"]
    )
    assert [
        doc_id for doc_id, row in outputs["line_dedup"].items() if FOOTER in row.text
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"].values())
    assert EXACT_COPY not in outputs["line_dedup"]
    assert set(outputs["line_dedup"]) - set(outputs["simhash_near_dedup"]) == {
        REFLOWED_COPY
    }
    assert set(CLEAN) <= set(outputs["simhash_near_dedup"]) == set(outputs["packing"])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_documents_df(spark, [], lang=[]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
