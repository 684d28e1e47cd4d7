"""Token counting with rank-synchronous BPE, which merges all pre-tokens in a batch as a single ragged array."""

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm import arrays
from orderlake.llm.documents import doc_id, text_or_empty
from orderlake.llm.tokenizing import (
    SLICE_BYTES,
    Ragged,
    PreTokenizer,
    WordCache,
    split_into_words,
    broadcast_tokenizer,
    is_split_safe,
)

_NO_MERGE = np.iinfo(np.int32).max
# Mixes different kinds of words to detect tokenizers whose pre-tokens depend on adjacent words.
_PROBE_TEXT = "It's 12 345 a  b. (c) \n d! ? é e.f,g.\n\nh "


class MergeTable:
    """Lookup table of BPE merges, built from ``(left, right, result)`` rows of symbol ids in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._results = merges.astype(np.int64).reshape(-1, 3).T
        ranks = np.arange(len(left), dtype=np.int32)
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, self._results, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "a merge ranks before one that makes its parts, so equal pairs cannot merge at once"
            )
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))

    def surviving_symbols(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each non-empty sequence after applying all merges.

        In each iteration, every sequence merges all occurrences of its lowest-ranked pair. Finished sequences are
        removed from the arrays, and ranks are recomputed only for pairs adjacent to a merge.
        """
        symbols = symbols.astype(np.int64)
        counts = np.diff(offsets)
        active = np.arange(len(counts))
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        while len(active):
            lengths = counts[active]
            offsets = arrays.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            unfinished = min_ranks != _NO_MERGE
            keep_mask = np.repeat(unfinished, lengths)
            positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )

            symbols[positions] = self._results[ranks[positions]]
            ranks[positions], keep_mask[positions + 1] = -1, False
            counts[active] -= np.diff(np.searchsorted(positions, offsets))
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[unfinished]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged - 1, merged])
            ranks[changed] = self._rank_of(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return counts

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        positions = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[positions] == pairs, self._ranks[positions], _NO_MERGE
        )


class TokenCounter:
    """Byte-level BPE token counter. ``tokenizers`` only normalizes and pre-tokenizes; ``MergeTable`` applies merges."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._splitter = PreTokenizer(Tokenizer.from_str(definition))
        self._refuse_other_kinds(config)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
                int,
            )
        )
        alphabet = ByteLevel.alphabet()
        self._inner_symbols, self._final_symbols = np.zeros(
            (2, ord(max(alphabet)) + 1), np.int64
        )
        for character in alphabet:
            self._inner_symbols[ord(character)] = vocabulary[character]
            self._final_symbols[ord(character)] = vocabulary[character + word_suffix]
        self._cache = WordCache(
            self._splitter, self._count_pre_tokens, self._count_words
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return arrays.row_sums(*self._cache.of_texts(texts))

    def _count_pre_tokens(self, code_points: np.ndarray, offsets: np.ndarray) -> Ragged:
        symbols = self._inner_symbols[code_points]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_symbols[code_points[last_positions]]
        return self._merges.surviving_symbols(symbols, offsets), np.arange(len(offsets))

    def _count_words(self, words: list[str]) -> Ragged:
        word_parts = [self._specials.split(word) for word in words]
        pre_tokens = [self._pre_tokens_of(parts) for parts in word_parts]
        flat_pre_tokens = pa.array(chain.from_iterable(pre_tokens), pa.large_string())
        symbol_counts, _ = self._count_pre_tokens(*arrays.code_points(flat_pre_tokens))
        counts = arrays.row_sums(
            symbol_counts,
            arrays.lengths_to_offsets([len(tokens) for tokens in pre_tokens]),
        )
        return counts + [len(parts) - 1 for parts in word_parts], np.arange(
            len(words) + 1
        )

    def _pre_tokens_of(self, parts: list[str]) -> list[str]:
        return [token for part in parts for token in self._splitter.pre_tokens(part)]

    def _refuse_other_kinds(self, config: dict) -> None:
        model = config["model"]
        if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("only byte-level BPE tokenizers can be counted by merging")
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        unsupported += [
            name
            for name in ("single_word", "normalized")
            if any(token[name] for token in config["added_tokens"])
        ]
        if unsupported:
            raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
        per_word = self._pre_tokens_of(
            split_into_words(pa.array([_PROBE_TEXT]))[0].to_pylist()
        )
        if per_word != self._splitter.pre_tokens(_PROBE_TEXT) or not all(
            map(is_split_safe, config["added_tokens"])
        ):
            raise ValueError("the tokenizer's pre-tokens reach across words")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row.

    Counts match running ``tokenizers`` on the full text without adding special tokens. A special token in the text
    counts as one, and null or empty text has zero tokens. Rows are processed independently with no shuffle, so null
    ids and duplicate rows are preserved. Empty input returns no rows, and other columns are ignored.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter = _worker_counter(definition.value)
        counts = [
            counter.count(text_slice)
            for text_slice in arrays.text_slices(texts, SLICE_BYTES)
        ]
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    text = text_or_empty()
    return docs.select(
        doc_id(),
        octet_length(text).cast("long").alias("n_bytes"),
        n_tokens(text).alias("n_tokens"),
    )


@lru_cache(maxsize=1)
def _worker_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs (as in ``aaaa``), starting from the left."""
    indices = np.arange(len(positions))
    run_start_indices = np.maximum.accumulate(
        np.where(arrays.run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_start_indices) % 2 == 0]
