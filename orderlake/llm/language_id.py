"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list

from orderlake.llm import arrays
from orderlake.llm.documents import doc_id, text_or_empty
from orderlake.storage.scratch import Scratch

UNDETERMINED = "und"
# Maximum number of 4-byte weights, enforced during training because the model is broadcast.
MAX_WEIGHTS = 2**25
_SLICE_CHARS = 2**17


@dataclass(frozen=True)
class NgramHasher:
    """Maps the n-grams of lower-cased text, padded with a space at each end, to ``2 ** bits`` buckets."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse matrices, as CSR column indices and row offsets, that sum to the texts' bucket counts.

        An n-gram that crosses a text boundary maps to the extra column ``buckets``, which has zero weight.
        """
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        characters, offsets = arrays.code_points(padded)
        for start in range(0, len(characters), _SLICE_CHARS):
            for order in self.orders:
                hashes = arrays.window_hashes(
                    characters[start : start + _SLICE_CHARS + order - 1], order
                )
                columns = (hashes >> (32 - self.bits)).astype(np.intp)
                cross_boundary = (
                    offsets[1:, None] - np.arange(1, order) - start
                ).ravel()
                columns[
                    cross_boundary[
                        (cross_boundary >= 0) & (cross_boundary < len(columns))
                    ]
                ] = self.buckets
                yield columns, np.clip(offsets - start, 0, len(columns))


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes language classifier.

    ``log_likelihoods`` has a row per language, in the sorted order of ``languages``, and a column per bucket.
    """

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages and len(texts):
            log_joint = np.hstack(
                [
                    self._log_joint(chunk)
                    for chunk in arrays.text_slices(texts, _SLICE_CHARS // 2)
                ]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ][has_letter]
            scores[has_letter] = (
                1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[has_letter]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _log_joint(self, texts: pa.Array) -> np.ndarray:
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for columns, offsets in self.hasher.sparse_rows(texts):
            for totals, weights in zip(log_joint, self.log_likelihoods, strict=True):
                totals += arrays.row_sums(weights.take(columns), offsets, np.float64)
        return log_joint


def train_language_model(
    labelled_docs: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a ``lang`` label. No other column is read.

    Rows with a null label, or a null or empty text, are skipped, and duplicate rows count each time. With no usable
    rows, the model has no languages. Each task pre-aggregates its counts, so a dominant language causes no skew,
    and only the aggregated matrix is collected to the driver.
    """
    arrays.ensure_importable_on_workers(labelled_docs.sparkSession)
    examples = labelled_docs.select(col("lang").cast("string"), text_or_empty()).filter(
        "lang is not null"
    )
    max_languages = MAX_WEIGHTS // hasher.buckets
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit a model of {hasher.bits} bits"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = defaultdict(lambda: np.zeros(hasher.buckets + 1, np.int64))
        doc_counts = defaultdict(int)
        for batch in arrays.batch_slices(batches, 32 * _SLICE_CHARS):
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                doc_counts[language] += len(texts)
                for columns, _ in hasher.sparse_rows(texts):
                    ngram_counts[language] += np.bincount(
                        columns, minlength=hasher.buckets + 1
                    )
        for language, counts in ngram_counts.items():
            # Reuse the zero-weight column to store the document count.
            counts[-1] = doc_counts[language]
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "n": counts[seen],
                }
            )

    partial_counts = examples.filter("text != ''").mapInArrow(
        count_ngrams, "lang string, bucket long, n long"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    with Scratch(labelled_docs.sparkSession) as scratch:
        rows = scratch.materialize(
            totals.groupBy("lang").agg(
                collect_list("bucket").alias("buckets"),
                collect_list("n").alias("counts"),
            )
        )
        counts = {
            row.lang: np.bincount(row.buckets, row.counts).astype(np.float32)
            for row in rows.toLocalIterator()
        }
    return _fit_model(counts, hasher, smoothing)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text and return ``doc_id, lang_pred, score``.

    The score is the posterior probability. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model has no languages. Ties resolve to the language that sorts first. Rows are classified
    independently, so null ids and duplicate rows pass through. Empty input returns no rows, and other columns are
    ignored.
    """
    arrays.ensure_importable_on_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return docs.select(doc_id(), predict(text_or_empty()).alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _fit_model(
    counts: dict[str, np.ndarray], hasher: NgramHasher, smoothing: float
) -> LanguageModel:
    languages = tuple(sorted(counts))
    matrix = np.array([counts[language] for language in languages], np.float32).reshape(
        -1, hasher.buckets + 1
    )
    doc_counts = matrix[:, -1].astype(np.float64)
    # Buckets unseen in training carry no signal. Smoothing them would favour the language with the least text.
    seen = np.flatnonzero(matrix[:, :-1].any(axis=0))
    smoothed = matrix[:, seen] + smoothing
    log_likelihoods = np.zeros_like(matrix)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        hasher, languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )
