"""Exact substring deduplication using many small suffix arrays instead of one corpus-wide array.

A *window* is ``length`` consecutive bytes. Its *anchor* is its minimizer: the shorter substring with the smallest hash.
Equal windows have equal anchors, so partitioning windows by anchor misses no duplicates. Consecutive windows usually
share an anchor and are shuffled together as one *tile*. Tiles are grouped by a common substring, the *core*, which is
initially the anchor.

A group with a single tile has no duplicates. Identical tiles are marked as duplicates in full and sorted only once. A
group with too many distinct tiles for one task is split using longer cores. Tiles are identified by 64-bit hashes of
their core (``core``) and their bytes (``variant``).
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from orderlake.llm import arrays
from orderlake.llm.documents import (
    KEY,
    doc_id,
    join_by_key,
    key_columns,
    let,
    scratch_space,
    text_or_empty,
)
from orderlake.llm.lyndon_sort import suffix_array
from orderlake.operators.frames import union_all
from orderlake.operators.salted_join import salted_join
from orderlake.storage.scratch import Scratch, materialize

REPEAT_BYTES, GROUP_TILES = 200, 4096
_SLICE_BYTES = 2**21
_SORT_BYTES = 2**18
_WORD_BYTES = 8
_PLACE_BITS = 15
_SPLIT_WAYS = 8
# A run is ``windows`` consecutive windows from byte ``start`` of a document. ``lead`` is the anchor's offset in a tile.
_RUN_COLUMNS = [*KEY, "start", "windows"]
_RUN_SCHEMA = "doc_key long, text_key long, start int, windows int"
_TILE_SCHEMA = f"{_RUN_SCHEMA}, lead int, core long, variant long"


def remove_repeated_substrings(
    docs: DataFrame, length: int = REPEAT_BYTES, max_group_size: int = GROUP_TILES
) -> DataFrame:
    """Remove repeated substrings from each text's UTF-8 bytes and return ``doc_id, n_bytes, removed, kept`` per row.

    A byte is removed if it lies in a ``length``-byte window that also occurs elsewhere, including overlapping or
    separate occurrences in the same document. All occurrences are removed, so no tie-breaking is needed. Matches never
    cross document boundaries. ``removed`` lists the maximal ``[start, end)`` ranges. ``kept`` is binary because a range
    may end inside a multi-byte character.

    Null text is treated as empty. Every row is a separate document, even with a null or duplicate id, so duplicate rows
    count as repeats of each other. Empty input produces empty output, and other columns are ignored.
    """
    if not 0 < length < 2**_PLACE_BITS:
        raise ValueError(f"the length must be from 1 to {2**_PLACE_BITS - 1}")
    arrays.ensure_importable_on_workers(docs.sparkSession)
    texts = docs.select(doc_id(), *key_columns(), text_or_empty())
    with scratch_space(docs.sparkSession) as scratch:
        runs = union_all(
            df.select(*_RUN_COLUMNS)
            for df in _repeated_windows(texts, length, max_group_size, scratch)
        )
        ranges_by_doc = materialize(
            runs.repartition(*KEY)
            .groupBy(*KEY)
            .agg(
                collect_list("start").alias("starts"),
                collect_list(col("start") + col("windows") + (length - 1)).alias(
                    "ends"
                ),
            )
        )
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return (
        join_by_key(texts, ranges_by_doc, "left")
        .drop(*KEY)
        .mapInArrow(_remove_byte_ranges, schema)
    )


def _repeated_windows(
    texts: DataFrame, length: int, max_group_size: int, scratch: Scratch
) -> Iterator[DataFrame]:
    tiles = scratch.materialize(
        texts.mapInArrow(partial(_split_into_tiles, length), _TILE_SCHEMA)
    )
    has_multiple_variants = F.min("variant") < F.max("variant")
    core_stats = tiles.groupBy("core").agg(
        count("*").alias("tiles"), has_multiple_variants.alias("is_mixed")
    )
    shared_cores = scratch.materialize(core_stats.filter("tiles > 1").drop("tiles"))
    candidates = scratch.materialize(
        salted_join(tiles, shared_cores, "core", "inner", spread_by="doc_key")
    )
    yield candidates.filter("not is_mixed")

    tiles = candidates.filter("is_mixed").drop("is_mixed").withColumn("copies", lit(1))
    offsets_per_core = _count_anchor_positions(length)
    sortable = []
    while True:
        duplicates, unresolved = _distinct_tiles(tiles, scratch)
        yield duplicates
        if "bytes" not in unresolved.columns:
            unresolved = _with_bytes(unresolved, texts, length)
        unresolved = scratch.materialize(unresolved)
        is_oversized = (col("group_size") > max_group_size) & lit(offsets_per_core > 1)
        sortable.append(
            unresolved.filter(~is_oversized).select(
                "core", *_RUN_COLUMNS, "lead", "bytes"
            )
        )
        if unresolved.filter(is_oversized).isEmpty():
            break
        offsets_per_core = -(-offsets_per_core // _SPLIT_WAYS)
        tiles = scratch.materialize(
            _with_longer_cores(
                unresolved.filter(is_oversized), length, offsets_per_core
            )
        )
    groups = union_all(sortable).repartition("core").sortWithinPartitions("core")
    yield groups.mapInArrow(partial(_sort_groups, length), _RUN_SCHEMA)


def _distinct_tiles(tiles: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return the tiles that have an exact duplicate, and the deduplicated tiles of each unresolved group.

    A group is unresolved if it has multiple variants and at least one of them occurs only once.
    """
    dedup_keys = ["core", "variant"]
    first_values = (
        F.first(name).alias(name)
        for name in tiles.columns
        if name not in (*dedup_keys, "copies")
    )
    deduped = scratch.materialize(
        tiles.groupBy(*dedup_keys).agg(F.sum("copies").alias("copies"), *first_values)
    )
    group_stats = deduped.groupBy("core").agg(
        count("*").alias("group_size"), F.min("copies").alias("fewest")
    )
    unresolved_groups = group_stats.filter("group_size > 1 and fewest = 1").drop(
        "fewest"
    )
    return (
        salted_join(
            tiles,
            deduped.filter("copies > 1").select(*dedup_keys),
            dedup_keys,
            "left_semi",
            spread_by="doc_key",
        ),
        salted_join(
            deduped, unresolved_groups, "core", "inner", spread_by="variant"
        ).drop("variant"),
    )


def _with_bytes(tiles: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    def add_tile_bytes(data: Column) -> Column:
        return transform(
            "tiles",
            lambda tile: tile.withField(
                "bytes",
                substring(data, tile["start"] + 1, tile["windows"] + (length - 1)),
            ),
        )

    tile_list = collect_list(struct(*tiles.drop(*KEY).columns)).alias("tiles")
    tiles_by_doc = tiles.repartition(*KEY).groupBy(*KEY).agg(tile_list)
    source_docs = join_by_key(texts, tiles_by_doc, "inner").dropDuplicates(KEY)
    return source_docs.select(
        *KEY, inline(let(col("text").cast("binary"), add_tile_bytes))
    )


def _with_longer_cores(tiles: DataFrame, length: int, width: int) -> DataFrame:
    """Split tiles into bands of ``width`` anchor offsets and re-key each band by a longer core.

    A tile's windows in the same band overlap in all but ``width - 1`` bytes, and that overlap becomes the new core.
    """
    bands = expr(
        f"sequence(int((lead - windows + 1) div {width}), int(lead div {width}))"
    )
    band_start = col("band") * width
    lead = col("lead")
    new_lead = least(lead, band_start + (width - 1))
    n_windows = new_lead - greatest(lead - col("windows") + 1, band_start) + 1
    data = substring("bytes", lead - new_lead + 1, n_windows + (length - 1))
    return tiles.withColumn("band", explode(bands)).select(
        *KEY,
        (col("start") + lead - new_lead).alias("start"),
        n_windows.alias("windows"),
        new_lead.alias("lead"),
        xxhash64(
            "core",
            "band",
            substring("bytes", lead - band_start + 1, length - width + 1),
        ).alias("core"),
        xxhash64(data).alias("variant"),
        data.alias("bytes"),
        "copies",
    )


def _count_anchor_positions(length: int) -> int:
    """Return the number of possible anchor offsets in a window. An anchor is two fifths of the window length."""
    return length - max(1, 2 * length // 5) + 1


def _split_into_tiles(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = length - _count_anchor_positions(length) + 1
    for batch in arrays.batch_slices(batches, _SLICE_BYTES):
        data, offsets = arrays.raw_bytes(batch["text"])
        if len(data) < length:
            continue
        changes, anchors = np.hstack(list(_anchor_changes(data, length, anchor_bytes)))
        is_change = arrays.run_starts(anchors)
        changes = changes[is_change]
        anchors = anchors[is_change]

        starts = np.union1d(changes, offsets[offsets < len(data)])
        rows = np.searchsorted(offsets, starts, "right") - 1
        n_windows = (
            np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - length + 1)
            - starts
        )
        starts, rows, n_windows = (
            starts[n_windows > 0],
            rows[n_windows > 0],
            n_windows[n_windows > 0],
        )
        anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
        raw = data.tobytes()
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in KEY},
                "start": (starts - offsets[rows]).astype(np.int32),
                "windows": n_windows.astype(np.int32),
                "lead": (anchors - starts).astype(np.int32),
                "core": _hashes(raw, anchors, anchors + anchor_bytes),
                "variant": _hashes(raw, starts, starts + n_windows + length - 1),
            }
        )


def _anchor_changes(
    data: np.ndarray, length: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield two-row arrays: the window offsets where the anchor may change, and the corresponding anchor offsets.

    Hash ties are broken by choosing the leftmost position.
    """
    n_candidates = length - anchor_bytes + 1
    positions = np.arange(1 << _PLACE_BITS, dtype=np.uint32)
    for chunk_start in range(
        0, len(data) - length + 1, len(positions) - n_candidates + 1
    ):
        chunk = data[chunk_start : chunk_start + len(positions) + anchor_bytes - 1]
        hashes = arrays.window_hashes(chunk.astype(np.uint32), anchor_bytes)
        minimizers = hashes & ~positions[-1] | positions[: len(hashes)]
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        changes = np.flatnonzero(arrays.run_starts(minimizers))
        yield np.stack([changes, minimizers[changes] & positions[-1]]) + chunk_start


def _hashes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = map(raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts)).view(
        np.int64
    )


def _sort_groups(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated runs in each tile group, combining small groups into one suffix array.

    The last group of each batch is buffered because it may continue in the next batch.
    """
    pending = []
    for batch in batches:
        tiles = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(arrays.run_starts(tiles["core"].to_numpy()))
        for first, end in arrays.chunk_row_ranges(
            arrays.raw_bytes(tiles["bytes"])[1][group_starts], _SORT_BYTES
        ):
            yield _find_repeated_runs(
                tiles[group_starts[first] : group_starts[end]], length
            )
        pending = [tiles[start:] for start in group_starts[-1:]]
    yield from (_find_repeated_runs(tiles, length) for tiles in pending)


def _find_repeated_runs(tiles: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of windows that occur more than once among the tiles.

    Equal windows have the same anchor offset, so the suffix array can use anchor-aligned machine words as symbols.
    Every window has a body of ``body_words`` whole words. The suffix array groups windows with equal bodies, and the
    remaining head and tail bytes are compared to confirm a match.
    """
    word_size = min(_WORD_BYTES, (length + 1) // 2)
    body_words = (length + 1) // word_size - 1
    data, offsets = arrays.raw_bytes(tiles["bytes"])
    padded = data.tobytes() + bytes(2 * _WORD_BYTES)
    word_view = np.ndarray(len(data) + _WORD_BYTES + 1, "<u8", padded, strides=1)
    masks = np.array([256**size - 1 for size in range(_WORD_BYTES + 1)], np.uint64)

    def read_bytes(positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return word_view[positions] & masks.take(sizes, mode="clip")

    phases = tiles["lead"].to_numpy() % word_size
    n_windows = tiles["windows"].to_numpy()
    n_words = (np.diff(offsets) - phases) // word_size
    word_starts = np.repeat(
        offsets[:-1] + phases, n_words
    ) + word_size * arrays.concat_ranges(np.zeros_like(n_words), n_words)
    interval_ids = _equal_prefix_intervals(
        read_bytes(word_starts, word_size), body_words
    )

    rows, shifts = np.repeat(np.arange(len(tiles)), n_windows), arrays.concat_ranges(
        np.zeros(len(tiles), np.int64), n_windows
    )
    head_sizes = (phases[rows] - shifts) % word_size
    body_ids = interval_ids[
        arrays.lengths_to_offsets(n_words)[rows] + (shifts + head_sizes) // word_size
    ]
    rows, shifts, head_sizes, body_ids = (
        values[body_ids >= 0] for values in (rows, shifts, head_sizes, body_ids)
    )
    starts = offsets[rows] + shifts
    tail_starts = starts + head_sizes + word_size * body_words
    tail_sizes = length - head_sizes - word_size * body_words
    keys = [
        read_bytes(tail_starts + _WORD_BYTES, tail_sizes - _WORD_BYTES),
        read_bytes(tail_starts, tail_sizes),
        read_bytes(starts, head_sizes),
        body_ids * word_size + head_sizes,
    ]
    order = np.lexsort(keys)
    repeated = np.sort(
        order[_in_non_singleton_run(arrays.run_starts(*(key[order] for key in keys)))]
    )

    rows, shifts = rows[repeated], shifts[repeated]
    run_starts = np.flatnonzero(
        arrays.run_starts(rows, shifts - np.arange(len(shifts)))
    )
    return pa.record_batch(
        {
            **{name: tiles[name].take(rows[run_starts]) for name in KEY},
            "start": (
                tiles["start"].to_numpy()[rows[run_starts]] + shifts[run_starts]
            ).astype(np.int32),
            "windows": np.diff(run_starts, append=len(rows)).astype(np.int32),
        }
    )


def _equal_prefix_intervals(symbols: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return an interval id per suffix, shared by those with the same first ``prefix_length`` symbols; -1 if unique."""
    suffixes = suffix_array(symbols)
    suffixes = suffixes[suffixes <= len(symbols) - prefix_length]
    matching = np.arange(1, len(suffixes))
    for offset in range(prefix_length):
        matching = matching[
            symbols[suffixes[matching] + offset]
            == symbols[suffixes[matching - 1] + offset]
        ]
    is_start = np.ones(len(suffixes), bool)
    is_start[matching] = False
    interval_ids = np.full(len(symbols), -1)
    interval_ids[suffixes] = np.where(
        _in_non_singleton_run(is_start), np.cumsum(is_start), -1
    )
    return interval_ids


def _in_non_singleton_run(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))


def _remove_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    range_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    for batch in arrays.batch_slices(batches, _SLICE_BYTES):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        n_bytes = [len(text) for text in texts]
        removed = [[] for _ in texts]
        for row in np.flatnonzero(batch["starts"].is_valid()):
            starts, ends = (
                np.sort(batch[name][row].values.to_numpy())
                for name in ("starts", "ends")
            )
            is_start = np.append(True, starts[1:] > ends[:-1])
            removed[row] = list(
                zip(
                    starts[is_start].tolist(),
                    ends[np.roll(is_start, -1)].tolist(),
                    strict=True,
                )
            )
            range_pairs = pairwise(
                [(0, 0), *removed[row], (n_bytes[row], n_bytes[row])]
            )
            texts[row] = b"".join(
                texts[row][start:end] for (_, start), (end, _) in range_pairs
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "removed": pa.array(removed, pa.list_(range_type)),
                "kept": texts,
            }
        )
