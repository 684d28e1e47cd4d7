"""Detect benchmark contamination by approximate string matching: a q-gram filter followed by banded alignment.

By the q-gram lemma, a passage of ``m`` characters and a text within ``k`` edits of it share at least
``m + 1 - q * (k + 1)`` q-grams, which lie on ``k + 1`` adjacent diagonals. A window slides along each band of
diagonals, and a passage is aligned at every offset that meets this threshold. The filter has no false negatives.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from orderlake.llm import arrays
from orderlake.llm.documents import let, text_or_empty
from orderlake.storage.scratch import Scratch, materialize

# Text capacity of one broadcast index, measured in non-overlapping passages. A full index takes about 40 MB.
INDEX_PASSAGES = 2**15
_LEAKS = "array<struct<item_id:long,end:long,edits:long>>"
_SLICE_CHARS = 2**19
_MAX_HITS = 2**21
_FILTER_BITS = 22
_ALIGNED_AT_ONCE = 2048
# Valid text never contains a lone surrogate, so a run of them prevents matches from crossing document boundaries.
_TEXT_SEPARATOR = "\ud800"


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for leak detection. Case and whitespace are normalized in documents and benchmark items.

    A passage is any ``passage_chars`` consecutive characters of an item (about 13 words by default), or the whole item
    if it is shorter. A document leaks the item if any substring is within ``edit_budget`` edits of a passage. Items
    shorter than ``min_chars`` are ignored, since such phrases occur in clean text by chance.
    """

    passage_chars: int = 80
    min_chars: int = 24
    error_percent: int = 8
    q: int = 10

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "the sizes must satisfy 0 < q <= min_chars <= passage_chars"
            )
        if (
            self.edit_budget(self.passage_chars)
            < self.passage_chars * self.error_percent // 100
        ):
            raise ValueError(
                "so many edits could destroy every q-gram of a passage; lower q or error_percent"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance: ``error_percent`` of the length, capped so that one q-gram stays intact."""
        return np.minimum(length * self.error_percent // 100, length // self.q - 1)

    def shared_qgrams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edit_budget(length) + 1)

    def sections(self, item: str, passages: int) -> list[str]:
        """Split the normalized item into overlapping sections of up to ``passages`` passages, with none repeated."""
        text = _normalize_text(item)[0].tobytes().decode("utf-32-le").strip(" ")
        overlap = self.passage_chars - 1
        starts = (
            range(0, max(1, len(text) - overlap), passages)
            if len(text) >= self.min_chars
            else []
        )
        return [text[start : start + passages + overlap] for start in starts]


class PassageIndex:
    """Positional q-gram index over the concatenated text of ``item_id, section`` rows."""

    def __init__(self, rows: list[tuple[int | None, str]], rule: LeakRule):
        self._rule = rule
        self._item_ids = [item_id for item_id, _ in rows]
        characters, offsets = arrays.code_points(
            pa.array([section for _, section in rows], pa.string())
        )
        self._characters = characters
        self._offsets = offsets
        self._passage_chars = np.minimum(np.diff(offsets), rule.passage_chars)
        self._most_edits = int(rule.edit_budget(rule.passage_chars))
        # Bands are two steps wide and one step apart, so at least one band contains all diagonals of a match.
        self._step = max(self._most_edits, 1)
        self._aligned_diagonals = 2 * (self._step + self._most_edits)

        positions = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - rule.q + 1)
        hashes = arrays.window_hashes(characters, rule.q)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = positions[order].astype(np.int32)
        self._sections = np.repeat(
            np.arange(len(rows), dtype=np.int32), np.diff(offsets)
        )
        self._may_occur = np.zeros(1 << _FILTER_BITS, bool)
        self._may_occur[hashes >> (32 - _FILTER_BITS)] = True

    def leaks(self, texts: list[str]) -> list[list[dict]]:
        """Return the closest match per leaked item for each text. Ties are resolved in favor of the last match."""
        # An alignment reports only its best match, so it must never span matches from two texts.
        separator = _TEXT_SEPARATOR * (self._aligned_diagonals + self._most_edits)
        characters, keep_mask = _normalize_text(separator.join(["", *texts, ""]))
        original_positions = np.flatnonzero(keep_mask)
        starts = arrays.lengths_to_offsets(
            [len(text) + len(separator) for text in texts]
        ) + len(separator)
        matches = []
        for candidates in self._candidates(characters, 0):
            edits, ends, sections = self._align(characters, *candidates)
            last_positions = original_positions[ends - 1]
            rows = np.searchsorted(starts, last_positions, "right") - 1
            order = np.lexsort((-last_positions, edits, sections, rows))
            best = order[arrays.run_starts(rows[order], sections[order])]
            matches += np.stack(
                [edits, last_positions + 1 - starts[rows], rows, sections], axis=1
            )[best].tolist()
        results: list[dict] = [{} for _ in texts]
        for edits, end, row, section in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            item_id = self._item_ids[section]
            results[row].setdefault(
                item_id,
                {"item_id": item_id, "end": min(end, len(texts[row])), "edits": edits},
            )
        return [list(by_item.values()) for by_item in results]

    def _candidates(
        self, characters: np.ndarray, text_offset: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches that pass the q-gram filter, as passage starts in the index and band starts in the text."""
        hashes = arrays.window_hashes(characters, self._rule.q)
        positions = np.flatnonzero(self._may_occur.take(hashes >> (32 - _FILTER_BITS)))
        posting_starts = np.searchsorted(self._hashes, hashes[positions])
        counts = (
            np.searchsorted(self._hashes, hashes[positions], "right") - posting_starts
        )
        max_match_length = self._rule.passage_chars + self._most_edits
        if counts.sum() > _MAX_HITS and len(characters) > 4 * max_match_length:
            middle = len(characters) // 2
            yield from self._candidates(
                characters[: middle + max_match_length], text_offset
            )
            yield from self._candidates(characters[middle:], text_offset + middle)
            return

        index_positions = self._places[
            arrays.concat_ranges(posting_starts, counts)
        ].astype(np.int64)
        hits = (
            np.repeat(positions, counts) - index_positions
        ) // self._step << 32 | index_positions
        # Each hit also falls in the band that starts one step lower.
        min_starts, sizes = self._dense_windows(
            np.sort(np.concatenate([hits, hits - 2**32]))
        )
        for start, end in arrays.chunk_row_ranges(
            arrays.lengths_to_offsets(sizes), _ALIGNED_AT_ONCE
        ):
            windows = arrays.concat_ranges(min_starts[start:end], sizes[start:end])
            passages = windows & 0xFFFFFFFF
            yield passages, passages + (windows >> 32) * self._step + text_offset

    def _dense_windows(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of window starts that meet the q-gram threshold, as their lower bounds and sizes.

        ``hits`` must be sorted. Hits and starts are packed as ``band << 32 | position``. Each window is assigned to its
        first hit, must stay within that hit's section, and must cover the last hit required to meet the threshold.
        """
        positions = hits & 0xFFFFFFFF
        bands = hits - positions
        sections = self._sections[positions]
        lengths = self._passage_chars[sections]
        last_required = np.arange(len(hits)) + self._rule.shared_qgrams(lengths) - 1
        min_covering_starts = (
            hits.take(last_required, mode="clip") + self._rule.q - lengths
        )
        min_starts = np.maximum(min_covering_starts, bands + self._offsets[sections])
        np.maximum(min_starts[1:], hits[:-1] + 1, out=min_starts[1:])
        max_starts = np.minimum(hits, bands + self._offsets[sections + 1] - lengths)
        is_dense = (last_required < len(hits)) & (min_starts <= max_starts)
        return min_starts[is_dense], (max_starts - min_starts + 1)[is_dense]

    def _align(
        self, characters: np.ndarray, passages: np.ndarray, band_starts: np.ndarray
    ) -> np.ndarray:
        """Return ``edits, ends, sections`` for each passage whose best banded alignment is within the edit budget."""
        sections = self._sections[passages]
        lengths = self._passage_chars[sections]
        text_starts = band_starts - self._most_edits
        width = self._aligned_diagonals
        text = characters.take(
            text_starts + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        pattern = self._characters.take(
            passages + np.arange(lengths.max())[:, None], mode="clip"
        )
        edits = np.zeros(
            (width, len(passages)), np.min_scalar_type(2 * self._rule.passage_chars)
        )
        # Any run of insertions within the edit budget is a sum of these power-of-two gap lengths.
        gaps = [2**power for power in range(self._most_edits.bit_length())]
        for row, expected in enumerate(pattern):
            prev_edits = edits
            edits = edits + ((text[row : row + width] != expected) & (row < lengths))
            np.minimum(edits[:-1], prev_edits[1:] + 1, out=edits[:-1])
            for gap in gaps:
                np.minimum(edits[gap:], edits[:-gap] + gap, out=edits[gap:])
        ends = text_starts + width - 1 - edits[::-1].argmin(axis=0) + lengths
        matches = np.stack([edits.min(axis=0), ends, sections])
        return matches[:, matches[0] <= self._rule.edit_budget(lengths)]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_passages: int = INDEX_PASSAGES,
) -> DataFrame:
    """Match documents against a benchmark of ``item_id, text`` and return ``doc_id, leaks`` for every row.

    Each leak has the ``item_id``, the match's exclusive ``end`` character offset in the document, and its ``edits``.
    Each item is listed once with its closest match. Ties go to the last match, so an exact quote reports where it ends.
    A passage shared by several items matches all of them. Null and empty texts on either side never match. Each row's
    full text is searched independently with no shuffle, so null ids and duplicate rows pass through and an empty input
    returns no rows. Other columns are ignored.
    """
    result = _with_leaks(docs.select("doc_id", "text"), benchmark, rule, index_passages)
    return result.select(
        col("row.doc_id").cast("long").alias("doc_id"),
        _best_match_per_item("leaks").alias("leaks"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_passages: int = INDEX_PASSAGES,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, rule, index_passages)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, index_passages: int
) -> DataFrame:
    """Return ``row, leaks`` per document. A benchmark too large for one index takes one document scan per chunk."""
    spark = docs.sparkSession
    index_chars = index_passages * rule.passage_chars
    arrays.ensure_importable_on_workers(spark)

    @arrow_udf("array<string>")
    def split_items(items: pa.Array) -> pa.Array:
        return pa.array(
            [rule.sections(item, index_chars) for item in items.to_pylist()],
            pa.list_(pa.string()),
        )

    sections = benchmark.select(
        col("item_id").cast("long"),
        explode(split_items(text_or_empty())).alias("section"),
    )
    result = docs.select(struct("*").alias("row"), array().cast(_LEAKS).alias("leaks"))
    index = None
    with Scratch(spark) as scratch:
        for chunk in _chunk_sections(
            scratch.materialize(sections.distinct()).toLocalIterator(), index_chars
        ):
            if index:
                result = materialize(result)
                index.destroy()
            index = spark.sparkContext.broadcast(PassageIndex(chunk, rule))
            result = result.withColumn(
                "leaks", concat("leaks", _search(index, coalesce("row.text", lit(""))))
            )
    return result


def _chunk_sections(
    rows: Iterable[tuple[int | None, str]], max_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Chunk ``item_id, section`` rows into at most ``max_chars`` characters. A longer section gets its own chunk."""
    chunk, size = [], 0
    for item_id, section in rows:
        if chunk and size + len(section) > max_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append((item_id, section))
        size += len(section)
    if chunk:
        yield chunk


def _best_match_per_item(leaks_col: str) -> Column:
    """Keep the best match per item. An item may span several indexes, each of which reports its own match."""

    def deduplicate_by_item(sorted_leaks: Column) -> Column:
        return F.filter(
            sorted_leaks,
            lambda entry, i: (i == 0)
            | ~entry["item_id"].eqNullSafe(get(sorted_leaks, i - 1)["item_id"]),
        )

    with_sort_keys = transform(
        leaks_col,
        lambda leak: struct(
            leak["item_id"].alias("item_id"),
            leak["edits"].alias("edits"),
            (-leak["end"]).alias("back"),
            leak.alias("leak"),
        ),
    )
    return let(sort_array(with_sort_keys), deduplicate_by_item)["leak"]


def _search(index: Broadcast, text: Column) -> Column:
    @arrow_udf(_LEAKS)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        slices = arrays.text_slices(texts, _SLICE_CHARS)
        results = [
            doc_leaks
            for text_slice in slices
            for doc_leaks in index.value.leaks(text_slice.to_pylist())
        ]
        return pa.array(
            results,
            pa.list_(pa.struct(dict.fromkeys(["item_id", "end", "edits"], pa.int64()))),
        )

    return detect_leaks(text)


def _normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the text and collapse whitespace. Return the code points and a mask of the retained input positions."""
    characters = _build_folding_table().take(
        np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    )
    keep_mask = characters != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    return characters[keep_mask], keep_mask


@cache
def _build_folding_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    # All cased letters and whitespace characters are in the first two Unicode planes.
    table[: 2**17] = [
        ord(" " if char.isspace() else char.lower()[0])
        for char in map(chr, range(2**17))
    ]
    return table
