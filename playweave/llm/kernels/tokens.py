"""Byte-level BPE tokenization that encodes each distinct word once and caches the result."""

import codecs
import json
from itertools import count
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playweave.llm.kernels.text import offsets

ID_TYPE = np.dtype("<u4")
MAX_CACHED_BYTES = 2**25
WORDS_PER_CALL = 256
# Latin and Cyrillic letters with an optional leading space. The pre-tokenizer never splits these.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# Punctuation that ends a word, excluding characters used in special token names.
STOPS = "!\"#$%&'()*+,.:;=?"
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
VISIBLE_BYTES = ((0x21, 0x7E), (0xA1, 0xAC), (0xAE, 0xFF))
# This byte never occurs in UTF-8, so no BPE merge can span it.
SEPARATOR = "\xff"


class WordTokenizer:
    """Produces the same token ids as a ``tokenizers`` definition, as little-endian 32-bit integers.

    Uncached plain words are joined with a separator and sent to the BPE model in batches. Falls
    back to encoding whole texts if tokens may span word boundaries.
    """

    def __init__(self, definition: str):
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._bare = Tokenizer(self._whole.model)
        self._by_word = _words_are_independent(json.loads(definition))
        visible = [
            byte for first, last in VISIBLE_BYTES for byte in range(first, last + 1)
        ]
        substitutes = count(256)
        self._spelling = "".join(
            chr(b if b in visible else next(substitutes)) for b in range(256)
        )
        self._forget()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return [_encode_text(self._whole, text).tobytes() for text in texts]
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = offsets([len(text) for text in encoded])
        is_word_start = _find_word_starts(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _split_buffer(data, word_offsets).dictionary_encode()
        _, id_offsets, ids = (
            self._look_up(words.dictionary).take(words.indices).buffers()
        )
        edges = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [ids[start:end].to_pybytes() for start, end in zip(edges, edges[1:])]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > MAX_CACHED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        plain = pc.match_substring_regex(
            words.take(misses).view(pa.large_string()), PLAIN_WORD
        )
        plain, other = misses[np.asarray(plain)], misses[~np.asarray(plain)]
        misses = np.concatenate([plain, other])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        batch_splits = range(WORDS_PER_CALL, len(plain), WORDS_PER_CALL)
        plain_ids = map(
            self._encode_plain, np.split(np.asarray(words.take(plain)), batch_splits)
        )
        other_ids = [
            _encode_text(self._whole, word.decode()).tobytes()
            for word in words.take(other).tolist()
        ]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *plain_ids, pa.array(other_ids, words.type)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_plain(self, words: np.ndarray) -> pa.Array:
        joined = SEPARATOR.encode("latin-1").join([b"", *words, b""])
        ids = _encode_text(
            self._bare, codecs.charmap_decode(joined, "strict", self._spelling)[0]
        )
        is_separator = ids == self._bare.token_to_id(SEPARATOR)
        edges = np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        return _split_buffer(ids[~is_separator].tobytes(), edges * ID_TYPE.itemsize)

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.large_binary())


def split_into_chunks(ids: bytes, capacity: int) -> list[tuple[int, int, int, bytes]]:
    """Return (index, start, length, ids) per chunk. Only the first may be under ``capacity``."""
    item_size = ID_TYPE.itemsize
    ends = range(len(ids) // item_size, 0, -capacity)[::-1]
    return [
        (index, start, end - start, ids[start * item_size : end * item_size])
        for index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _split_buffer(data: bytes, edges: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


def _find_word_starts(text: bytes) -> np.ndarray:
    """Return a mask over offsets, including the end, of guaranteed pre-tokenizer split points."""

    def is_in(chars: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in chars for byte in range(256))
        return np.frombuffer(text.translate(lookup_table), bool)

    is_printable = is_in(ascii_letters + digits + punctuation)
    is_whitespace = is_in(" \n")
    starts = np.zeros(len(text) + 1, bool)
    starts[1:-1] = (
        is_printable[:-1] & is_whitespace[1:]
        | is_in(ascii_letters)[:-1] & is_in(STOPS)[1:]
    )
    starts[:-2] |= is_in(" ")[:-1] & is_printable[1:]
    starts[2:-1] |= is_printable[:-2] & is_in("\n")[1:-1] & is_printable[2:]
    return starts


def _words_are_independent(definition: dict) -> bool:
    """Return whether no token can span a boundary marked by :func:`_find_word_starts`."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if SEPARATOR in token] == [SEPARATOR]
        and not any(
            _find_word_starts(token["content"].encode()).any()
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in definition["added_tokens"]
        )
    )
