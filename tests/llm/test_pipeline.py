"""End-to-end pipeline tests on a synthetic corpus whose only "toxic" word is the placeholder ``zilch``."""

import pytest

import corpus_pipeline
from tests.builders import write_rows
from tests.llm.corpus import (
    assert_same_documents,
    documents,
    edge_case_rows,
    generate_text,
    words_of,
)

SCHEMA = "doc_id bigint, text string, source string"
BENCHMARK_TEXT = generate_text(999, 14)


def write_tables(spark, data_dir, rows, labels):
    docs = documents(
        spark, [(*row, (None, "a", "b")[i % 3]) for i, row in enumerate(rows)], SCHEMA
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    write_rows(data_dir / "labels.parquet", "doc_id bigint, toxic bigint", labels)
    write_rows(
        data_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_TEXT), (None, None)],
    )
    return docs


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 80)) for n in range(100, 200)]
    clean_rows += [
        row for row in dict.fromkeys(edge_case_rows()) if len(words_of(row[1])) >= 50
    ]
    removed_by_stage = {
        "quality_rules": [
            (200, "spam ham eggs " * 30),
            *(row for row in edge_case_rows() if row not in clean_rows),
        ],
        "toxicity": [
            (n, f"{generate_text(n, 40)} zilch. {generate_text(-n - 1000, 40)}")
            for n in range(300, 330)
        ],
        "near_duplicates": [
            (7, generate_text(7, 80)),
            (400, generate_text(100, 80).upper()),
            (401, generate_text(101, 78)),
        ],
        "decontamination": [
            (500, f"{generate_text(500, 60)}: {BENCHMARK_TEXT[5:-10]}!")
        ],
    }
    rows = clean_rows + sum(removed_by_stage.values(), [])
    docs = write_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n >= 300)) for n in (*range(100, 180), *range(300, 320))],
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for stage, removed_rows in removed_by_stage.items():
        for row in removed_rows:
            rows.remove(row)
        assert_same_documents(
            spark.read.parquet(f"{tmp_path}/out/{stage}.parquet"), docs, rows
        )
    assert sorted(
        repr(row.doc_id) for row in packed_df.filter("piece = 0").collect()
    ) == sorted(repr(doc_id) for doc_id, _ in clean_rows)


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "emptied"])
def test_stages_handle_empty_input(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
