from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderlake.llm import queries
from orderlake.storage.scratch import materialize
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    as_multiset,
    reference_token_ids,
    random_text,
)

BANNER = random_text(100, 12)
ITEM = random_text(101, 30)
COLUMNS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(COLLIDING_COLUMN_NAMES, pa.string()),
    }
)


def write_tables(directory, rows):
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, COLUMNS), directory / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [ITEM, None]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [
        (1, f"{random_text(1, 80)}\n{BANNER}"),
        (2, random_text(2, 100)),
        (3, random_text(3, 40_000)),
        (None, random_text(4, 70)),
    ]
    # Synthetic low-quality documents.
    low_quality = [(10, None), (11, ""), (12, random_text(5, 80).replace(" ", "### "))]
    exact_duplicate = (13, clean[0][1])
    with_banner = (14, f"{BANNER}\n{random_text(6, 60)}")
    without_banner = (14, random_text(6, 60))
    near_duplicates = [(15, random_text(2, 95)), clean[1]]
    contaminated = (16, f"{random_text(7, 60)} {ITEM}")
    input_dir = write_tables(
        tmp_path,
        [
            *clean,
            *low_quality,
            exact_duplicate,
            with_banner,
            *near_duplicates,
            contaminated,
        ],
    )
    expected_by_stage = [
        [*clean, exact_duplicate, with_banner, *near_duplicates, contaminated],
        [*clean, without_banner, *near_duplicates, contaminated],
        [*clean, without_banner, contaminated],
        [*clean, without_banner],
    ]

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.columns == COLUMNS.names, name
        assert as_multiset(docs_df.select("doc_id", "text", "n_chars")) == as_multiset(
            (*row, len(row[1])) for row in expected
        ), name

    token_counts = Counter()
    for piece in corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(reference_token_ids(queries.TRAINING_TOKENIZER, text)) + 1
        for doc_id, text in expected
    }


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("line_dedup", [None, 1, 2, 3, 3]),
        ("ngram_jaccard_join", [None, 1, 2, 3]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3]),
        ("best_fit_packing", [None, 1, 2, 3, 3]),
    ],
)
def test_downstream_stages_handle_unfiltered_rows(spark, tmp_path, name, kept_ids):
    input_dir = write_tables(
        tmp_path, [(None, None), (1, None), (2, ""), (3, BANNER), (3, BANNER)]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept_ids)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
