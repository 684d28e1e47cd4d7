"""Word shingling and a lossless prefix filter that prunes sets which cannot meet the similarity threshold."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from orderlake.llm import arrays
from orderlake.llm.documents import KEY
from orderlake.operators.frames import estimated_bytes
from orderlake.session import parallelism
from orderlake.storage.scratch import Scratch

_SLICE_BYTES = 2**22
_INPUT_BYTES_PER_CELL = 2**23
_MAX_CELLS = 2**24
_NO_OWNER = 0
# A row describes a document if ``cell`` is null. Otherwise it holds packed postings for that cell (hash bucket).
_SCAN_SCHEMA = """doc_id long, doc_key long, text_key long, set_id long, n_shingles long, needed long, shared long,
    cell int, keys binary, owners binary"""


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their sets of ``words``-word shingles is at least ``percent``.

    ASCII letters are lowercased. A text shorter than the shingle size produces a single shingle. A text with no words
    produces none and never matches. Shingles and sets are identified by 64-bit hashes.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of this size must share with any similar set."""
        return -(-size * self.percent // 100)

    def needed_overlap(self, size: np.ndarray, other_size: int) -> np.ndarray:
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        n_words = arrays.row_sums(
            is_word.to_numpy(zero_copy_only=False), token_lists.offsets.to_numpy()
        )
        encoded = tokens.filter(is_word).dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        ).take(encoded.indices.to_numpy())

        padding = np.maximum(self.words - n_words, 0)
        padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), padding), 0)
        shingles = arrays.splitmix64_finalize(
            arrays.window_hashes(padded, self.words)
        ).view(np.int64)
        starts = arrays.lengths_to_offsets(n_words + padding)[:-1]
        ends = starts + np.where(n_words, n_words + padding - self.words + 1, 0)
        sorted_hashes = (
            np.sort(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )
        return [hashes[arrays.run_starts(hashes)] for hashes in sorted_hashes]


def scan_sets(
    texts: DataFrame, similarity: Similarity, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_id`` and ``n_shingles``, and the ``KEY`` of one row per near-duplicate candidate set.

    At most ``size - least_overlap`` of a set's shingles can be missing from a similar set. In hash order, prefixes that
    exceed this length by an eighth of the set size must therefore have several shingles in common. Only the prefixes
    are shuffled, as packed postings, to count how many shingles of each also occur in another set's prefix.
    """
    spark = texts.sparkSession
    n_cells = max(
        parallelism(spark),
        min(estimated_bytes(texts) // _INPUT_BYTES_PER_CELL, _MAX_CELLS),
    )
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.batch_slices(batches, _SLICE_BYTES):
            for columns in _scan_slice(batch, similarity, n_cells):
                nulls = [None] * len(next(iter(columns.values())))
                yield pa.record_batch(
                    [
                        pa.array(columns.get(field.name, nulls), field.type)
                        for field in schema
                    ],
                    schema,
                )

    def count_shared(packed: pa.Table) -> pa.Table:
        keys = _unpack_column(packed["keys"], np.uint32)
        owners = _unpack_column(packed["owners"], np.int64)
        order = np.argsort(keys)
        set_ids, counts = np.unique(
            owners[order][_has_other_owner(keys[order], owners[order])],
            return_counts=True,
        )
        return pa.table(_pack_by_cell(set_ids % n_cells, owners=set_ids, counts=counts))

    def sum_counts(packed: pa.Table) -> pa.Table:
        set_ids, inverse = np.unique(
            _unpack_column(packed["owners"], np.int64), return_inverse=True
        )
        totals = np.bincount(inverse, _unpack_column(packed["counts"], np.int64))
        return pa.table({"set_id": set_ids, "shared": totals.astype(np.int64)})

    scanned = scratch.materialize(texts.mapInArrow(scan_batches, _SCAN_SCHEMA))
    docs = scanned.where("cell is null")
    packed = scanned.where("cell is not null").select("cell", "keys", "owners")
    partial_counts = packed.groupBy("cell").applyInArrow(
        count_shared, "cell int, owners binary, counts binary"
    )
    cross_slice_counts = partial_counts.groupBy("cell").applyInArrow(
        sum_counts, "set_id long, shared long"
    )
    local_counts = docs.where("n_shingles > 0").select(
        "set_id", "shared", "needed", struct(*KEY).alias("key")
    )
    sets = (
        local_counts.unionByName(cross_slice_counts, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            F.min("key").alias("key"),
            (F.sum("shared") >= F.max("needed")).alias("is_suspect"),
        )
    )
    candidates = scratch.materialize(sets.where("is_suspect").select("key.*"))
    return docs.select("doc_id", *KEY, "set_id", "n_shingles"), candidates


def postings(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode each text into one ``set_id, size, shingle`` row per distinct shingle."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.batch_slices(batches, _SLICE_BYTES):
            sets = similarity.sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            yield pa.record_batch(
                {
                    "set_id": np.repeat(_set_ids(sets), sizes),
                    "size": np.repeat(sizes, sizes),
                    "shingle": np.concatenate(sets),
                }
            )

    return texts.select("text").mapInArrow(
        explode_shingles, "set_id long, size long, shingle long"
    )


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )


def _scan_slice(
    batch: pa.RecordBatch, similarity: Similarity, n_cells: int
) -> tuple[dict, dict]:
    """Return the document rows and the packed posting rows for one batch slice.

    A prefix shingle shared by multiple sets in the slice is counted locally and emitted once with ``_NO_OWNER``. Even
    a very frequent shingle therefore sends its cell only one posting per slice, which limits skew.
    """
    sets = similarity.sets(batch["text"])
    set_ids = _set_ids(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    min_overlaps = similarity.least_overlap(sizes)
    prefix_sizes = np.minimum(sizes - min_overlaps + sizes // 8 + 1, sizes)

    distinct_rows = np.unique(set_ids, return_index=True)[1]
    keys = np.concatenate([sets[row][: prefix_sizes[row]] for row in distinct_rows])
    rows = np.repeat(distinct_rows, prefix_sizes[distinct_rows])
    order = np.argsort(keys)
    is_shared, is_first = np.empty((2, len(keys)), bool)
    is_shared[order], is_first[order] = _has_other_owner(
        keys[order], rows[order]
    ), arrays.run_starts(keys[order])

    documents = {name: batch[name] for name in ("doc_id", *KEY)} | {
        "set_id": set_ids,
        "n_shingles": sizes,
        "needed": min_overlaps // 8 + 1,
        "shared": np.bincount(rows[is_shared], minlength=len(sets)),
    }
    # Hashes are truncated to 32 bits within a cell. Collisions only add false positives, which the exact search drops.
    unique_keys = keys[is_first]
    owners = np.where(is_shared, _NO_OWNER, set_ids[rows])[is_first]
    return documents, _pack_by_cell(
        (unique_keys >> 32) % n_cells, keys=unique_keys.astype(np.uint32), owners=owners
    )


def _has_other_owner(sorted_keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(arrays.run_starts(sorted_keys))
    has_multiple_owners = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    return np.repeat(has_multiple_owners, np.diff(starts, append=len(owners)))


def _pack_by_cell(cell_ids: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Return one row per cell, packing that cell's values from each column into a single binary value."""
    order = np.argsort(
        cell_ids.astype(np.min_scalar_type(cell_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(arrays.run_starts(cell_ids[order]))
    offsets = np.append(starts, len(order))
    packed = {
        name: arrays.binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return {"cell": pa.array(cell_ids[order[starts]], pa.int32()), **packed}


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([arrays.raw_bytes(chunk)[0] for chunk in column.chunks]).view(
        dtype
    )
