"""Canonical, length-limited Huffman codes over token ids, with vectorized encoding and decoding."""

from functools import cached_property

import numpy as np

from orderlake.llm import arrays

# A code must fit in a 32-bit window even when it starts up to seven bits into its first byte.
LONGEST_CODE = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, up to ``max_bits``, using package-merge. Unused ids get length 0."""
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= LONGEST_CODE or len(used) > 2**max_bits:
        raise ValueError(
            f"{len(used)} ids cannot be coded with max_bits={max_bits}; at most {LONGEST_CODE} is allowed"
        )
    ids_by_frequency = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[ids_by_frequency].astype(np.int64)

    leaf_masks, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_frequency[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code, fully defined by its code lengths. Codewords are ordered by length, then by token id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        self._ids_in_order = used[np.argsort(lengths[used], kind="stable")]
        self._table_shares = 1 << (
            self._width - lengths[self._ids_in_order].astype(np.int64)
        )
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        table_offsets = arrays.lengths_to_offsets(self._table_shares)[:-1].astype(
            np.uint64
        )
        self._left_aligned[self._ids_in_order] = table_offsets << (64 - self._width)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids. Return the MSB-first bitstream and the starting bit offset of each block."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = arrays.lengths_to_offsets(lengths)
        starts = offsets[:-1]
        # Shift each code into a 64-bit window starting at its 32-bit word. Codes are under 32 bits, so skip no word.
        shifted_codes = self._left_aligned.take(ids) >> (starts & 31).view(np.uint64)
        word_pairs = np.add.reduceat(
            shifted_codes, np.flatnonzero(arrays.run_starts(starts >> 5))
        )
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_size],
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode and concatenate the blocks at the given bit offsets. A partial last block is padded with garbage ids.

        Blocks are independent, so decoding is vectorized across them, with one table lookup per id.
        """
        padded = b"".join([bitstream, bytes(4)])
        windows = np.ndarray(len(bitstream) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        blocks = np.empty((block_size, len(block_offsets)), np.uint32)
        for step in range(block_size):
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            blocks[step] = entries = self._table.take(
                lookahead >> (32 - self._width), mode="clip"
            )
            positions += entries & 31
        return (blocks >> 5).T.ravel()

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding lookup table that maps each lookahead bit pattern to ``token_id << 5 | code_length``."""
        entries = self._ids_in_order << 5 | self.lengths[self._ids_in_order]
        return np.repeat(entries.astype(np.uint32), self._table_shares)
