"""Batch tokenization from a ``tokenizers`` definition, with a per-word cache of token ids."""

import json
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstar.llm.arrays import Ragged, as_byte_arrays, concat_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 500
_NOWHERE, _BEFORE, _BETWEEN = range(3)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A byte-level tokenizer never merges across word boundaries. For such a tokenizer, texts are
    split into words and the ids of a bounded number of words are cached, which is several times
    faster. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known: dict[bytes, bytes] = {}
        self._cuts = _find_safe_split_points(json.loads(definition))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._cuts is None:
            batch = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in batch), TOKEN_ID_DTYPE
            )
            return Ragged.of_sizes(ids, list(map(len, batch)))

        raw = as_byte_arrays(texts)
        is_split = np.zeros(len(raw.values) + 1, bool)
        split_rules = self._cuts.take(
            raw.values[:-1].astype(np.uint16) << 8 | raw.values[1:]
        )
        is_split[raw.bounds] = True
        in_same_text = ~is_split[1:-1]
        is_split[:-2] |= (split_rules == _BEFORE) & in_same_text
        is_split[1:-1] |= split_rules == _BETWEEN
        split_points = np.flatnonzero(is_split)
        words = Ragged(raw.values, split_points).to_binary().dictionary_encode()

        distinct = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        codes = words.indices.to_numpy()
        sizes = distinct.sizes[codes]
        by_word = Ragged.of_sizes(
            distinct.values[concat_ranges(distinct.bounds[codes], sizes)], sizes
        )
        return Ragged(
            by_word.values, by_word.bounds[np.searchsorted(split_points, raw.bounds)]
        )

    def _encode_words(self, words: list[bytes]) -> Ragged:
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._tokenize([words[i] for i in cache_misses])
        ):
            packed_ids[i] = ids
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[words[i]] = ids
        sizes = np.fromiter(map(len, packed_ids), np.int64) // TOKEN_ID_DTYPE.itemsize
        return Ragged.of_sizes(
            np.frombuffer(b"".join(packed_ids), TOKEN_ID_DTYPE), sizes
        )

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word.

        Byte-level tokens have one character per byte, so their lengths give the word boundaries.
        """
        texts = [word.decode() for word in words]
        chunks = [
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        ]
        batch = self._tokenizer.encode_batch_fast(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in batch), TOKEN_ID_DTYPE
        )
        word_ends = np.cumsum([0, *map(len, words)])
        bounds = np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
        return Ragged(ids, bounds).to_binary().to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _find_safe_split_points(definition: dict) -> np.ndarray | None:
    """Return the split rule for each byte pair, or None if the tokenizer needs whole texts."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(map(model.get, ("dropout", "unk_token", "end_of_word_suffix")))
        and not model.get("continuing_subword_prefix")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added
        )
    )
    if not is_plain_byte_level:
        return None
    split_rules = np.full((256, 256), _NOWHERE, np.uint8)
    split_rules[list(string.ascii_letters.encode()), :0x80] = _BETWEEN
    split_rules[:, list(string.ascii_letters.encode())] = _NOWHERE
    split_rules[0x20, 0x21:] = _BEFORE
    # In UTF-8, all non-ASCII whitespace starts with one of these bytes.
    split_rules[0x20, [0xC2, 0xE1, 0xE2, 0xE3]] = _NOWHERE
    for token in added:
        token_bytes = list(f" {token['content']}".encode())
        split_rules[token_bytes[:-1], token_bytes[1:]] = _NOWHERE
    return split_rules
