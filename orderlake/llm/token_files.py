"""On-disk storage for token ids, Huffman-coded using corpus-wide frequencies.

A dataset is a directory of ``shard=<number>/*.tokens`` files in ascending ``doc_id`` order, plus a ``code`` table with
the code length of each token id. Each file is a sequence of frames, and documents never span frames. All numbers are
little-endian. Frame layout:

    header        "HUFT", global token offset (u64), document count (u32), tokens per block (u32),
                  bitstream size in bytes (u64), CRC-32 of the next five sections (u32)
    doc ids       i64 per document
    validity      u8 per document: whether its doc id is non-null
    token counts  u32 per document
    checkpoints   u64 per block: its starting bit offset, so that blocks can be decoded independently
    bitstream     Huffman codes, most significant bit first
    terminator    one zero byte
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from orderlake.errors import DataError
from orderlake.llm import arrays
from orderlake.llm.binary_files import FRAME_END, read_files, write_frames
from orderlake.llm.documents import doc_id, text_or_empty, scratch_space
from orderlake.llm.huffman import CanonicalCode, code_lengths
from orderlake.llm.tokenizing import (
    SLICE_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)
from orderlake.session import parallelism

_MAGIC, _SUFFIX = b"HUFT", ".tokens"
_HEADER = struct.Struct("<4sQIIQI")
_RUNS_SCHEMA = "shard int, start long, n_tokens long, doc_ids array<long>, sizes array<long>, ids binary"


@dataclass(frozen=True)
class Frame:
    start: int
    doc_ids: pa.Array
    sizes: np.ndarray
    block_size: int
    bits: bytes
    checkpoints: np.ndarray

    def to_bytes(self) -> bytes:
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            has_id,
            self.sizes.astype("<u4"),
            self.checkpoints.astype("<u8"),
        )
        body = b"".join([*(section.tobytes() for section in sections), self.bits])
        header = _HEADER.pack(
            _MAGIC,
            self.start,
            len(self.sizes),
            self.block_size,
            len(self.bits),
            zlib.crc32(body),
        )
        return header + body + FRAME_END

    def ids(self, code: CanonicalCode, start: int, end: int) -> np.ndarray:
        """Return the token ids in the frame-relative range ``[start, end)``, decoding only the required blocks."""
        checkpoints = self.checkpoints[
            start // self.block_size : -(-end // self.block_size)
        ]
        return code.decode(self.bits, checkpoints, self.block_size)[
            start % self.block_size :
        ][: end - start]


def parse_frames(content: bytes) -> Iterator[Frame]:
    """Yield the frames of a token file. Raise ``DataError`` if a frame is truncated or corrupt."""
    view, offset = memoryview(content), 0

    def read(dtype: str, count: int) -> np.ndarray:
        nonlocal offset
        size = count * np.dtype(dtype).itemsize
        if offset + size > len(view):
            raise DataError("a token file is cut off")
        offset += size
        return np.frombuffer(view[offset - size : offset], dtype)

    while offset < len(view):
        magic, start, n_docs, block_size, n_bytes, checksum = _HEADER.unpack(
            read("u1", _HEADER.size)
        )
        if magic != _MAGIC or not block_size:
            raise DataError("not a token file")
        body_start = offset
        doc_ids, has_id, sizes = (
            read("<i8", n_docs),
            read("?", n_docs),
            read("<u4", n_docs),
        )
        checkpoints, bits = read("<u8", -(-int(sizes.sum()) // block_size)), read(
            "u1", n_bytes
        )
        if zlib.crc32(view[body_start:offset]) != checksum:
            raise DataError("a token file is damaged")
        read("u1", len(FRAME_END))
        yield Frame(
            start,
            pa.array(doc_ids.copy(), mask=~has_id),
            sizes,
            block_size,
            bits.tobytes(),
            checkpoints,
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shards: int | None = None,
    max_bits: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write a new dataset in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null ids sort first, ties are broken by a hash of the text, and
    duplicate rows are preserved. Other columns are ignored, and empty input produces an empty dataset. Readers load a
    whole shard into memory, so size ``shards`` like the shuffle partition count, which is the default.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        start = 0
        for batch in arrays.batch_slices(batches, SLICE_BYTES):
            ids, offsets = get_worker_encoder(definition.value).encode(
                batch["text"], end_id
            )
            batch_offsets = np.array([0, len(batch)])
            yield pa.record_batch(
                {
                    "shard": shard,
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": arrays.list_array(batch["doc_id"], batch_offsets),
                    "sizes": arrays.list_array(np.diff(offsets), batch_offsets),
                    "ids": [
                        ids.astype("<u2" if ids.max() < 2**16 else "<u4").tobytes()
                    ],
                }
            )
            start += len(ids)

    # The text hash reduces skew by letting rows with the same doc_id (such as null) span multiple shards.
    sort_keys = ["doc_id", xxhash64("text")]
    sharded_docs = docs.select(doc_id(), text_or_empty()).repartitionByRange(
        shards or parallelism(spark), *sort_keys
    )
    with scratch_space(spark) as scratch:
        runs = scratch.materialize(
            sharded_docs.sortWithinPartitions(*sort_keys).mapInArrow(
                tokenize, _RUNS_SCHEMA
            )
        )
        lengths = code_lengths(_count_ids(runs), max_bits)
        frames = _encode_runs(runs, CanonicalCode(lengths), block_size)
        write_frames(
            frames.sortWithinPartitions("shard", "start"), path, _SUFFIX, "shard"
        )
    used_ids = np.flatnonzero(lengths)
    code_table = pa.table({"id": used_ids, "bits": lengths[used_ids].astype(np.int32)})
    # Write the code table last so that its presence marks the dataset as complete.
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{path}/code")


def read_canonical_code(spark: SparkSession, path: str) -> CanonicalCode:
    code_table = spark.read.parquet(f"{path}/code").toArrow()
    return CanonicalCode(
        np.bincount(code_table["id"].to_numpy(), code_table["bits"].to_numpy()).astype(
            np.uint8
        )
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each document, with ``ids`` packed as little-endian uint32."""
    arrays.ensure_importable_on_workers(spark)
    code = spark.sparkContext.broadcast(read_canonical_code(spark, path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            for frame in parse_frames(content.as_buffer()):
                offsets = arrays.lengths_to_offsets(frame.sizes)
                yield pa.record_batch(
                    {
                        "doc_id": frame.doc_ids,
                        "start": frame.start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": arrays.binary_array(
                            frame.ids(code.value, 0, offsets[-1]).astype("<u4"), offsets
                        ),
                    }
                )

    files = read_files(spark, path, f"*{_SUFFIX}")
    return files.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_token_ids(runs: pa.RecordBatch) -> Iterator[np.ndarray]:
    for ids, count in zip(runs["ids"], runs["n_tokens"].to_pylist(), strict=True):
        yield np.frombuffer(ids.as_buffer(), f"<u{ids.as_buffer().size // count}")


def _count_ids(runs: DataFrame) -> np.ndarray:
    """Return the frequency of each token id. The array length is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for ids in (ids for batch in batches for ids in _iter_token_ids(batch)):
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = runs.select("ids", "n_tokens").mapInArrow(
        count_partition, "id long, n long"
    )
    ids, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _encode_runs(runs: DataFrame, code: CanonicalCode, block_size: int) -> DataFrame:
    tokens_per_shard = dict(sorted(runs.groupBy("shard").sum("n_tokens").collect()))
    shard_starts = dict(
        zip(
            tokens_per_shard,
            accumulate(tokens_per_shard.values(), initial=0),
            strict=False,
        )
    )
    broadcast_state = runs.sparkSession.sparkContext.broadcast((code, shard_starts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard_starts = broadcast_state.value
        for batch in batches:
            for row, ids in enumerate(_iter_token_ids(batch)):
                shard = batch["shard"][row].as_py()
                start = shard_starts[shard] + batch["start"][row].as_py()
                frame = Frame(
                    start,
                    batch["doc_ids"][row].values,
                    batch["sizes"][row].values.to_numpy(),
                    block_size,
                    *code.encode(ids, block_size),
                )
                yield pa.record_batch(
                    {
                        "shard": [f"{shard:07d}"],
                        "start": [start],
                        "frame": [frame.to_bytes()],
                    }
                )

    return runs.mapInArrow(encode, "shard string, start long, frame binary")
