"""Corpus tokenization with a ``tokenizers`` file, caching the result for each distinct word on each worker."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlake.llm import arrays

SLICE_BYTES = 2**22
_CACHE_BYTES, _WORDS_PER_CALL = 2**22, 64
# Latin and Cyrillic letters.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)]))
)
# The character that represents byte 0 in byte-level tokenizers.
_ZERO_BYTE = "\u0100"

Ragged = tuple[np.ndarray, np.ndarray]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer file's contents so executors need no local copy. The size scales with the vocabulary."""
    arrays.ensure_importable_on_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into a ragged array of short strings, such as ``" word"`` and ``"."``.

    Splits occur before a space or newline known not to follow whitespace, between such a newline and a letter, and
    between a letter and a comma or period. Standard pre-tokenizer patterns never match across these boundaries.
    """
    data, offsets = arrays.raw_bytes(texts)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_bytes = data.take(spaces - 1, mode="clip")
    safe = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Non-ASCII whitespace uses the UTF-8 lead bytes C2 and E1 to E3.
    wide = np.flatnonzero(prev_bytes > 0x7F)
    safe[wide] = (data.take(spaces[wide] - 2, mode="clip") > 0xC2) | (
        data.take(spaces[wide] - 3, mode="clip") > 0xE3
    )
    spaces = spaces[safe]
    line_starts = spaces[data[spaces] == ord("\n")] + 1
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))

    def is_letter(lead_pos: np.ndarray, ascii_pos: np.ndarray) -> np.ndarray:
        lead, continuation, ascii_byte = (
            data.take(pos, mode="clip") for pos in (lead_pos, lead_pos + 1, ascii_pos)
        )
        # All characters with lead byte C3 are letters, except the multiplication and division signs.
        return ((ascii_byte | 0x20) - ord("a") < 26) | (
            (lead == 0xC3) & (continuation | 0x20 != 0xB7)
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    after_letters = is_letter(punctuation - 2, punctuation - 1)
    before_letters = is_letter(line_starts, line_starts)
    for positions in (
        offsets,
        spaces,
        punctuation[after_letters],
        line_starts[before_letters],
    ):
        is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class PreTokenizer:
    """A normalizer and pre-tokenizer with a fast path for *plain* words: letters with an optional leading space.

    The fast path uses a precomputed lookup table of each letter's pre-tokenized form. It is enabled only if the
    tokenizer treats a run of all the letters as one pre-token that matches the table. Otherwise no word is plain.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        char_map = {
            letter: "".join(self.pre_tokens(letter)) for letter in _PLAIN_LETTERS
        }
        char_map[" "] = "".join(self.pre_tokens(" a")).removesuffix(char_map["a"])
        probes = (_PLAIN_LETTERS, " " + _PLAIN_LETTERS[::-1])
        probes_match = all(
            self.pre_tokens(probe) == ["".join(map(char_map.get, probe))]
            for probe in probes
        )
        self._plain = (
            f"^ ?[{_PLAIN_LETTERS}]+$"
            if probes_match and all(map(char_map.get, _PLAIN_LETTERS))
            else "$."
        )
        lookup_table = [
            char_map.get(chr(code_point), "")
            for code_point in range(ord(max(char_map)) + 1)
        ]
        self._characters, self._offsets = arrays.code_points(pa.array(lookup_table))

    def pre_tokens(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [token for token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def is_plain(self, words: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(words, self._plain).to_numpy(
            zero_copy_only=False
        )

    def spell(self, plain_words: pa.Array) -> Ragged:
        """Return the code points of each plain word's single pre-token."""
        letters, offsets = arrays.code_points(plain_words)
        lengths = np.diff(self._offsets).take(letters)
        code_points = self._characters[
            arrays.concat_ranges(self._offsets.take(letters), lengths)
        ]
        return code_points, arrays.lengths_to_offsets(lengths)[offsets]


class WordCache:
    """Memory-bounded cache of per-word integer results, such as token ids or counts.

    On a cache miss, plain words are converted with ``PreTokenizer.spell`` and passed to ``pre_token_fn``. All other
    words are passed unchanged to ``word_fn``.
    """

    def __init__(
        self,
        pre_tokenizer: PreTokenizer,
        pre_token_fn: Callable[[np.ndarray, np.ndarray], Ragged],
        word_fn: Callable[[list[str]], Ragged],
    ):
        self._splitter = pre_tokenizer
        self._of_pre_tokens = pre_token_fn
        self._of_words = word_fn
        self._words = pa.array([], pa.large_string())
        self._values = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def of_texts(self, texts: pa.Array) -> Ragged:
        """Return the concatenated per-word results for each text."""
        words, word_offsets = split_into_words(texts)
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, cache_indices = (
            encoded.dictionary,
            encoded.indices.to_numpy()[n_cached:],
        )
        self._compute(self._words[n_cached:])
        lengths = np.diff(self._offsets).take(cache_indices)
        values = self._values.take(
            arrays.concat_ranges(self._offsets.take(cache_indices), lengths)
        )
        self._shrink()
        return values, arrays.lengths_to_offsets(lengths)[word_offsets]

    def _compute(self, words: pa.Array) -> None:
        is_plain = self._splitter.is_plain(words)
        plain_values, plain_offsets = self._of_pre_tokens(
            *self._splitter.spell(words.filter(is_plain))
        )
        other_values, other_offsets = self._of_words(
            words.filter(~is_plain).to_pylist()
        )
        lengths = np.empty(len(words), np.int64)
        values = np.empty(len(plain_values) + len(other_values), np.uint32)
        lengths[is_plain], lengths[~is_plain] = np.diff(plain_offsets), np.diff(
            other_offsets
        )
        is_plain_value = np.repeat(is_plain, lengths)
        values[is_plain_value], values[~is_plain_value] = plain_values, other_values
        self._offsets = np.append(self._offsets, np.cumsum(lengths) + len(self._values))
        self._values = np.append(self._values, values)

    def _shrink(self) -> None:
        """Evict the newest entries when over the size limit, since words seen first tend to be the most frequent."""
        end_offsets = arrays.raw_bytes(self._words)[1][1:]
        if len(end_offsets) and end_offsets[-1] > _CACHE_BYTES:
            n_retained = int(np.searchsorted(end_offsets, _CACHE_BYTES // 2))
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._values = self._values[: self._offsets[-1]]


class Encoder:
    """Encodes full texts to the same ids as ``tokenizers``, without adding special tokens or truncating."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._cache = None
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if _supports_per_word_encoding(json.loads(definition)):
            self._model_alone = Tokenizer(self._tokenizer.model)
            self._cache = WordCache(
                PreTokenizer(self._tokenizer),
                self._encode_pre_tokens,
                self._encode_texts,
            )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids followed by ``end_id``, as little-endian uint32."""
        ids, offsets = (
            self._cache.of_texts(texts)
            if self._cache
            else self._encode_texts(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))

    def _encode_texts(self, texts: list[str]) -> Ragged:
        return _encode_with_tokenizer(self._tokenizer, texts)

    def _encode_pre_tokens(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Ragged:
        """Encode pre-tokens in batches to amortize call overhead, joining them with a separator that never merges."""
        joined = (
            np.insert(code_points, offsets[1:], ord(_ZERO_BYTE))
            .tobytes()
            .decode("utf-32-le")
        )
        boundaries = [
            *(offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL].tolist(),
            len(joined),
        ]
        ids, _ = _encode_with_tokenizer(
            self._model_alone,
            [joined[start:end] for start, end in pairwise(boundaries)],
        )
        sep_positions = np.flatnonzero(ids == self._tokenizer.token_to_id(_ZERO_BYTE))
        return np.delete(ids, sep_positions), np.append(
            0, sep_positions - np.arange(len(sep_positions))
        )


@lru_cache(maxsize=1)
def get_worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder. It defaults to one thread because Spark runs a worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: list[str], batch_size: int = 256
) -> Ragged:
    ids = [
        encoding.ids
        for start in range(0, len(texts), batch_size)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + batch_size], add_special_tokens=False
        )
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), arrays.lengths_to_offsets(
        [len(seq) for seq in ids]
    )


def is_split_safe(added_token: dict) -> bool:
    """Return whether ``split_into_words`` keeps an added token intact, including any whitespace the token consumes."""
    return not (
        added_token["lstrip"]
        or added_token["rstrip"]
        or set(added_token["content"]) & set(" \n,.")
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is standard byte-level BPE, where per-word and full-text encoding are equivalent."""
    pre_config = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_config.get("type") == "ByteLevel"
        and pre_config.get("use_regex", True)
        and not pre_config["add_prefix_space"]
        and not definition.get("normalizer")
        and all(map(is_split_safe, definition["added_tokens"]))
        and model.get("type") == "BPE"
        and [token for token in model["vocab"] if _ZERO_BYTE in token] == [_ZERO_BYTE]
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            )
        )
    )
