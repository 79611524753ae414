"""Vectorized batch tokenization that processes each distinct word only once."""

from __future__ import annotations

import json
import re
import string
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ringside.llm.merges import (
    BREAK,
    LEAF_SYMBOLS,
    Merges,
    split_into_leaves,
    packed,
    unpacked,
)
from ringside.llm.ragged import RaggedArray

ID_BYTES = 4

# Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)

_DROPPED, _INSIDE_WORD, _ENDS_WORD = range(3)
_SHAPE_BY_BYTE = np.frombuffer(
    bytes.maketrans(string.ascii_letters.encode(), b"x" * 26 + b"X" * 26), np.uint8
)
_MAX_CACHED_SHAPE_BYTES = 64
_PROBE_TEXT = "It's  two wörds,\n\n 12 camelCase.\nWe'll end "


class Vocabulary:
    """A byte-level BPE tokenizer built from the contents of a `tokenizers` JSON file.

    Normalization and pre-tokenization are delegated to `tokenizers`, so Unicode handling matches it exactly. The
    pre-tokenizer must not include trailing whitespace in a word, and must treat all ASCII letters of the same case
    identically except after an apostrophe. Ids and symbols are little-endian uint32, and texts must be valid UTF-8.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        match_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(config["normalizer"]),
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or any(t[f] for t in added_tokens for f in match_flags)
        ):
            raise ValueError(
                "only plain byte-level BPE with literally matched added tokens is supported"
            )

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner, self._last = (
            np.array([vocab[char + end] for char in BYTE_CHARACTERS], "<u4")
            for end in ("", suffix)
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or r"[^\s\S]"
        )

        minimal_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalizer = tokenizer.normalizer
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._roles_of_short = lru_cache(maxsize=2**17)(self._roles)
        probe = RaggedArray.of([_PROBE_TEXT.encode()])
        if self.spell(probe).to_list() != self._spell_one_by_one(probe).to_list():
            raise ValueError("the tokenizer splits words in an unsupported way")

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids for each text."""
        chunk_starts = _find_chunk_starts(texts.data)
        return texts.map_pieces(
            chunk_starts, lambda chunks: _remove_breaks(self.merge(self._spell(chunks)))
        )

    def spell(self, texts: RaggedArray) -> RaggedArray:
        """Convert each text to unmerged symbols, with a `BREAK` after each word. The result can be split anywhere."""
        return texts.map_pieces(_find_chunk_starts(texts.data), self._spell)

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply all BPE merges to each symbol sequence, preserving `BREAK` markers."""

        def merge_words(words: RaggedArray) -> RaggedArray:
            is_long = np.diff(words.offsets) > LEAF_SYMBOLS * ID_BYTES
            return words.map_either(is_long, self._merge_as_trees, self._merge_leaves)

        return sequences.map_pieces(
            (np.flatnonzero(sequences.data.view("<u4") == BREAK) + 1) * ID_BYTES,
            merge_words,
        )

    def _merge_leaves(self, leaves: RaggedArray) -> RaggedArray:
        tokens, is_start = self.merges.merge_leaves(
            leaves.data.view("<u4"), np.diff(leaves.offsets) // ID_BYTES
        )
        return _regroup_ids(tokens[is_start], is_start, leaves.offsets // ID_BYTES)

    def _merge_as_trees(self, words: RaggedArray) -> RaggedArray:
        trees = [
            list(split_into_leaves(unpacked(word), LEAF_SYMBOLS))
            for word in words.to_list()
        ]
        unmerged = RaggedArray.of([packed(leaf) for tree in trees for leaf in tree])
        leaves = map(unpacked, self._merge_leaves(unmerged).to_list())
        return RaggedArray.of(
            [
                packed(self.merges.concatenate(list(islice(leaves, len(tree)))))
                for tree in trees
            ]
        )

    def _spell(self, chunks: RaggedArray) -> RaggedArray:
        needs_fallback = pc.match_substring_regex(
            chunks.to_arrow().view("large_string"), rf"\x00|{self._added_pattern}"
        )
        return chunks.map_either(
            needs_fallback.to_numpy(zero_copy_only=False),
            self._spell_one_by_one,
            self._spell_by_shape,
        )

    def _spell_by_shape(self, chunks: RaggedArray) -> RaggedArray:
        """Convert chunks to symbols, pre-tokenizing once per shape (the chunk with ASCII letters masked as x or X)."""
        if self._normalizer:
            normalized = self._normalizer.normalize_str(
                b"\0".join(chunks.to_list()).decode()
            )
            chunks = RaggedArray.of(normalized.encode().split(b"\0"))
        shapes = _SHAPE_BY_BYTE[chunks.data]
        contraction_indices = np.minimum(
            np.flatnonzero(chunks.data == ord("'")) + [[1], [2]], len(shapes) - 1
        )
        shapes[contraction_indices] = chunks.data[contraction_indices]
        # A byte's role doubles as its output symbol count: 0 (dropped), 1 (the byte) or 2 (the byte and a `BREAK`).
        roles = (
            RaggedArray(shapes, chunks.offsets)
            .map_pieces(chunks.offsets, self._roles_of_all)
            .data
        )
        symbols = np.repeat(self._inner[chunks.data], roles)
        word_ends = np.flatnonzero(roles == _ENDS_WORD)
        break_indices = np.cumsum(roles, dtype=np.int64)[word_ends] - 1
        symbols[break_indices - 1], symbols[break_indices] = (
            self._last[chunks.data[word_ends]],
            BREAK,
        )
        return _regroup_ids(symbols, roles, chunks.offsets)

    def _roles_of_all(self, shapes: RaggedArray) -> RaggedArray:
        role_funcs = {True: self._roles_of_short, False: self._roles}
        return RaggedArray.of(
            [
                role_funcs[len(shape) < _MAX_CACHED_SHAPE_BYTES](shape)
                for shape in shapes.to_list()
            ]
        )

    def _roles(self, shape: bytes) -> bytes:
        text, roles, prev_end = shape.decode(), [], 0
        for _, (start, end) in self._split(text):
            roles += [_DROPPED] * len(text[prev_end:start].encode())
            roles += [_INSIDE_WORD] * (len(text[start:end].encode()) - 1) + [_ENDS_WORD]
            prev_end = end
        return bytes(roles).ljust(len(shape), bytes([_DROPPED]))[: len(shape)]

    def _spell_one_by_one(self, texts: RaggedArray) -> RaggedArray:
        def encode_symbols(text: str) -> bytes:
            symbols = []
            for i, part in enumerate(re.split(f"({self._added_pattern})", text)):
                if i % 2:
                    symbols += [self._added[part], BREAK]
                    continue
                for word, _ in self._split(
                    self._normalizer.normalize_str(part) if self._normalizer else part
                ):
                    *inner_bytes, last_byte = map(BYTE_CHARACTERS.index, word)
                    symbols += [*self._inner[inner_bytes], self._last[last_byte], BREAK]
            return np.array(symbols, "<u4").tobytes()

        return RaggedArray.of(
            [encode_symbols(text.decode()) for text in texts.to_list()]
        )


def _remove_breaks(sequences: RaggedArray) -> RaggedArray:
    ids = sequences.data.view("<u4")
    return _regroup_ids(ids[ids != BREAK], ids != BREAK, sequences.offsets // ID_BYTES)


def _regroup_ids(
    ids: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> RaggedArray:
    """Group flat `ids` into sequences, given the input `offsets` and the `counts` of ids produced per input element."""
    return RaggedArray(
        ids.view(np.uint8),
        np.append(0, np.cumsum(counts, dtype=np.int64))[offsets] * ID_BYTES,
    )


def _find_chunk_starts(text: np.ndarray) -> np.ndarray:
    """Return the offsets where ASCII whitespace follows a known non-whitespace character. No word spans them."""
    is_space = (text == 0x20) | (text - np.uint8(0x09) < 5)
    starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # In UTF-8, non-ASCII whitespace starts with C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    is_ambiguous = (text.take(starts - 2, mode="clip") == 0xC2) | (
        text.take(starts - 3, mode="clip") - np.uint8(0xE1) < 3
    )
    return starts[~is_ambiguous]


@lru_cache(maxsize=1)
def vocabulary_of(definition: str) -> Vocabulary:
    """Return the vocabulary for `definition`, caching one per process for reuse across tasks."""
    return Vocabulary(definition)
