import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import arrays, queries
from orderlake.llm.language_id import (
    NgramHasher,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import as_multiset, frame

LABELLED = [
    ("the cat sat on the mat", "en"),
    ("where is the station", "en"),
    ("der hund läuft über die straße", "de"),
    ("le chat est sur la table", "fr"),
    (None, "xx"),
    ("", "yy"),
    ("no label here", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(LABELLED, "text string, lang string").coalesce(2)
    )


def bucket_counts(text, hasher):
    padded = np.array([ord(char) for char in f" {text.lower()} "], np.uint32)
    return Counter(
        int(arrays.window_hashes(padded[start : start + order], order)[0])
        >> (32 - hasher.bits)
        for order in hasher.orders
        for start in range(len(padded) - order + 1)
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    scored = queries.document_languages(spark, dataset_dir).join(
        spark.read.parquet(f"{dataset_dir}/documents.parquet"), "doc_id"
    )
    rows = scored.select("held_out", "lang", "lang_pred", "score").collect()
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert (
        len(rows) == 1000 and 200 < len(is_correct) < 300 and np.mean(is_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_posteriors_match_reference_naive_bayes(model):
    examples = [(text, lang) for text, lang in LABELLED if text and lang]
    counts_by_lang = {
        lang: sum(
            (bucket_counts(t, model.hasher) for t, label in examples if label == lang),
            Counter(),
        )
        for _, lang in examples
    }
    seen_buckets = set().union(*counts_by_lang.values())
    texts = ["a", "le", "St", "the hund", "zzz e"]
    for text, prediction in zip(
        texts, model.predict(pa.array(texts)).to_pylist(), strict=True
    ):
        joint_scores = {
            lang: sum(label == lang for _, label in examples)
            * math.prod(
                (
                    (lang_counts[bucket] + 0.1)
                    / (lang_counts.total() + 0.1 * len(seen_buckets))
                )
                ** n
                for bucket, n in bucket_counts(text, model.hasher).items()
                if bucket in seen_buckets
            )
            for lang, lang_counts in counts_by_lang.items()
        }
        assert prediction["lang_pred"] == max(joint_scores, key=joint_scores.get)
        assert prediction["score"] == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), abs=1e-4
        )


def test_chunking_long_text_counts_each_ngram_once():
    hasher = NgramHasher()
    texts = ["ab", "xyz" * 100_000, "", "q"]
    matrices = hasher.sparse_rows(pa.array(texts))
    totals = sum(
        arrays.row_sums(columns < hasher.buckets, offsets)
        for columns, offsets in matrices
    )
    assert totals.tolist() == [
        sum(max(0, len(text) + 3 - order) for order in hasher.orders) for text in texts
    ]


def test_handles_edge_case_rows(spark, model):
    mostly_german = "the cat " * 1000 + "der hund läuft " * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "123 !?"),
        (4, "the cat"),
        (4, "the cat"),
        (None, "le chat"),
        (5, mostly_german),
    ]
    result = identify_languages(frame(spark, rows, clashing=True), model).collect()
    assert model.languages == ("de", "en", "fr")
    assert as_multiset(row[:2] for row in result) == as_multiset(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (4, "en"),
            (4, "en"),
            (None, "fr"),
            (5, "de"),
        ]
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result)
    assert identify_languages(frame(spark, []), model).count() == 0


def test_ties_break_alphabetically_and_empty_training_set_predicts_und(spark):
    tied_examples = spark.createDataFrame(
        pa.table({"text": ["same", "same"], "lang": ["b", "a"]})
    )
    assert train_language_model(tied_examples).predict(
        pa.array(["same"])
    ).to_pylist() == [{"lang_pred": "a", "score": 0.5}]
    assert (
        train_language_model(tied_examples.limit(0))
        .predict(pa.array(["same"]))[0]["lang_pred"]
        .as_py()
        == "und"
    )
    with pytest.raises(ValueError, match="languages"):
        train_language_model(tied_examples, NgramHasher(bits=25))
