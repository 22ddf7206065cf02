"""End-to-end pipeline tests, plus operator tests with production settings on recorded documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, crc32, lit, when

import corpus_pipeline
from sluicebox.llm import queries
from sluicebox.llm.command import run_job
from sluicebox.llm.labels import held_out
from sluicebox.llm.scratch import keep
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    generate_text,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
SAMPLE_DOCUMENTS = [
    (1, generate_text(1, 300)),
    (2, generate_text(1, 300)),
    (3, replace_random_words(generate_text(1, 300), 0, 2)),
    (4, generate_text(4, 100).replace(" ", " | ")),
    (5, f"{generate_text(5, 100)}\nHome"),
    (6, f"{generate_text(6, 100)}<{PASSAGE}>"),
    (7, f"[{PASSAGE}]{generate_text(7, 100)}"),
    (8, f"{generate_text(8, 100)} {ITEM}"),
]


def write_tables(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, SAMPLE_DOCUMENTS + EDGE_CASE_ROWS)
    docs_df = queries.read_table(spark, data_dir, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = keep(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name], docs_df = {
            doc_id
            for (doc_id,) in collect_multiset(docs_df, "doc_id")
            - collect_multiset(output_df, "doc_id")
        }, output_df

    assert dropped_ids == {
        "quality_rules": {4, 9001, 9002, 9003, 9004, 9005, 9007, None},
        "near_duplicates": {2, 3, 9008},
        "repeated_passages": set(),
        "decontamination": {8},
    }
    expected = [
        (1, generate_text(1, 300)),
        (5, generate_text(5, 100)),
        (6, f"{generate_text(6, 100)}<>"),
        (7, f"[]{generate_text(7, 100)}"),
    ]
    assert collect_multiset(
        docs_df.filter("doc_id BETWEEN 1 AND 8"), "doc_id", "text"
    ) == Counter(expected)
    columns = ("doc_id", "start", crc32("ids"))
    assert collect_multiset(
        corpus_pipeline.run(spark, data_dir), *columns
    ) == collect_multiset(queries.build_token_chunks(docs_df), *columns)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_recorded_documents(spark, recorded_large, query, column):
    labels_df = queries.read_table(spark, recorded_large, "labels").select(
        "doc_id", col(column).alias("truth")
    )
    predictions_df = (
        query(spark, recorded_large).filter("held_out").join(labels_df, "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("predicted") == col("truth")).cast("int"))).first()[
            0
        ]
        >= 0.98
    )


def test_held_out_labels_and_metadata_do_not_leak_into_toxicity_scores(
    spark, recorded, tmp_path
):
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = queries.read_table(spark, recorded, "labels")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    placeholder_metadata = {"lang": lit("xx"), "source": lit("none")}
    queries.read_table(spark, recorded, "documents").withColumns(
        placeholder_metadata
    ).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_multiset(
            queries.toxicity_scores(spark, str(data_dir)), "doc_id", "score"
        )
        for data_dir in (recorded, tmp_path)
    )
    assert before == after


def test_job_runs_from_command_line(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, SAMPLE_DOCUMENTS)
    run_job(
        queries.JOBS,
        "",
        ["line_quality", "--data", data_dir, "--output", f"{data_dir}/result"],
    )
    assert collect_multiset(
        spark.read.parquet(f"{data_dir}/result").filter("NOT kept"), "doc_id"
    ) == {(4,): 1}
