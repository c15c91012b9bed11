"""Encode texts as token ids, packed as little-endian unsigned 32-bit integers.

A byte-level tokenizer never merges across the boundary before a word's leading space. Texts can therefore be split
there, each distinct word encoded once, and the ids reassembled. This is several times faster and gives identical ids.
"""

import json
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from launchlens.llm.batches import BATCH_BYTES, slice_by_bytes, to_utf8_bytes

ID_BYTES = 4
# An encoder clears its cache of words and their ids once it exceeds this size.
MAX_CACHE_BYTES = 16 * 1024**2
# The tokenizer is fastest at about this many words per string. Its results are large, so strings per call are capped.
_WORDS_PER_STRING, _STRINGS_PER_CALL = 100, 100
# Bytes that can't start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3 in UTF-8.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def token_sizes(tokenizer_json: str) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer can't be applied word by word."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
    ):
        return None
    alters_text = (
        config["normalizer"]
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    )
    spans_words = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if (
        alters_text
        or spans_words
        or not all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _binary_array_from_buffer(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _buffer_and_offsets(array: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        array.offset : array.offset + len(array) + 1
    ]
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of the words in all texts, and each text's offset into that array."""
    buffer, text_offsets = _buffer_and_offsets(texts.cast(pa.binary()))
    data = np.frombuffer(buffer, np.uint8)
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_WORD_START[data[1:]]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _binary_array_from_buffer(buffer, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without special tokens. ``sizes`` comes from ``token_sizes``."""

    def __init__(
        self,
        tokenizer_json: str,
        sizes: np.ndarray | None,
        remembered_bytes: int = MAX_CACHE_BYTES,
    ):
        self._sizes = sizes
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._remembered_bytes = remembered_bytes
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text. A null text yields empty bytes."""
        for batch in slice_by_bytes(texts, 2 * BATCH_BYTES):
            if self._sizes is None or not pc.sum(pc.binary_length(batch)).as_py():
                yield from (
                    self._ids([text]).tobytes() for text in to_utf8_bytes(batch)
                )
            else:
                yield from self._word_by_word(batch)

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids, offsets = _buffer_and_offsets(
            self._recall_words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return _binary_array_from_buffer(ids, offsets[text_offsets]).to_pylist()

    def _recall_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct words, tokenizing only the cache misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > self._remembered_bytes:
            self._known_words = self._known_ids = pa.array([], pa.binary())
        cache_indices = np.array(pc.index_in(words, self._known_words).fill_null(-1))
        if len(new_words := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
                len(new_words)
            )
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_words(new_words)]
            )
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated strings. A text's first word starts a new string if it has no leading space."""
        data, offsets = _buffer_and_offsets(words)
        first_bytes, second_bytes = (
            np.frombuffer(data, np.uint8).take(offsets[:-1] + i, mode="clip")
            for i in (0, 1)
        )
        forced_starts = np.flatnonzero(
            (first_bytes != ord(" "))
            | ~_IS_WORD_START[second_bytes]
            | (np.diff(offsets) < 2)
        )
        string_starts = np.union1d(
            forced_starts, [*range(0, len(words), _WORDS_PER_STRING), len(words)]
        )
        ids = self._ids(
            _binary_array_from_buffer(data, offsets[string_starts]).to_pylist()
        )
        token_ends = np.cumsum(self._sizes[ids], dtype=np.int32)
        return _binary_array_from_buffer(
            ids, ID_BYTES * np.searchsorted(token_ends, offsets, "right")
        )

    def _ids(self, strings: list[bytes]) -> np.ndarray:
        batches = batched(map(bytes.decode, strings), _STRINGS_PER_CALL)
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return np.fromiter(
            chain.from_iterable(
                encoding.ids for batch in encodings for encoding in batch
            ),
            "<u4",
        )
