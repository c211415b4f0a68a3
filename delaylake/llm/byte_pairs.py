"""Fast, exact ids of a byte-level BPE tokenizer for many texts.

A text may be cut before any single space that follows a non-space, because no token
of a byte-level BPE spans that place.  So the distinct words of a whole batch of texts are
split into the pieces that merging never crosses, the tokenizer's BPE model encodes the distinct
pieces in one call, and the texts are put together from their words' ids.  Texts where this
doesn't hold (runs of white space, special tokens) go through the tokenizer whole, so ids
always equal its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

CACHED_WORDS = 500_000
BATCH_BYTES = 8 << 20
END_OF_DOCUMENT = 2

# Scripts whose character classes are the same in every Unicode version.
NOT_PLAIN = r"[^\n -~¡-ɏ]"
# How byte-level BPE vocabularies split text before merging.  A word with other scripts stays whole.
SPLIT = regex.compile(
    r" [\n!-~¡-ɏ]*+[^\n -~¡-ɏ][^ ]*|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACE_RUN = re.compile(r" (?:\s|\Z)")
# A byte that UTF-8 never has.
BETWEEN = b"\xff"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _listed(values: pa.Array) -> pa.Array:
    """One list of all values."""
    return pa.LargeListArray.from_arrays(pa.array([0, len(values)], pa.int64()), values)


def _byte_letters() -> np.ndarray:
    """The printable stand-in that byte-level vocabularies use for each byte, as code points."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters = np.arange(256, dtype="<u4")
    others = [b for b in range(256) if b not in printable]
    letters[others] = 256 + np.arange(len(others))
    return letters


Ids = tuple[np.ndarray, np.ndarray]
"""Ids of several parts end to end, and where those of each part begin (plus the end)."""


def _chained(a: Ids, b: Ids) -> Ids:
    return np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1][1:] + len(a[0])])


def _picked(known: Ids, parts: np.ndarray) -> Ids:
    """The numbered parts, in the order and as often as asked for."""
    ids, bounds = known
    lengths = np.diff(bounds)[parts]
    ends = np.cumsum(np.append(0, lengths))
    return ids[np.arange(ends[-1]) + np.repeat(bounds[parts] - ends[:-1], lengths)], ends


class TextEncoder:
    """Ids of many texts, each distinct word and piece of a word encoded once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        vocabulary = self.tokenizer.get_vocab()
        self.has_all_bytes = all(chr(letter) in vocabulary for letter in self.letters)
        # How many bytes each token stands for, and whether it begins with a space, as a word's first token does.
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.begins_word = np.zeros(len(self.token_bytes), bool)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)
            self.begins_word[number] = token[:1] == chr(self.letters[0x20])
        self.letters[BETWEEN[0]] = 0x20
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")

    def _can_be_cut(self, text: str) -> bool:
        return self.has_all_bytes and not SPACE_RUN.search(text) and not any(token in text for token in self.special)

    def _whole(self, texts: list[str]) -> Ids:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum([0, *map(len, ids)])

    def _merged(self, pieces: pa.Array) -> Ids:
        """Ids of pieces that merging doesn't cross, by one call of the tokenizer's model."""
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        pieces = pieces.cast(pa.binary())
        data = np.frombuffer(pc.binary_join(_listed(pieces), BETWEEN)[0].as_buffer(), np.uint8)
        letters = self.letters[data].tobytes().decode("utf-32-le")
        ids = np.array(self.merger.encode_batch_fast([letters], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(pc.binary_length(pieces).to_numpy())) + 1
        return ids, np.append(0, ends)

    def _words(self, words: pa.Array) -> Ids:
        """Ids of words that each have a space before them."""
        text = " " + pc.binary_join(_listed(words), " ")[0].as_py() if len(words) else ""
        pieces = pa.array(SPLIT.findall(text), pa.string()).dictionary_encode()
        odd = pc.match_substring_regex(pieces.dictionary, NOT_PLAIN)
        known = _chained(self._merged(pieces.dictionary.filter(pc.invert(odd))), self._whole(pieces.dictionary.filter(odd).to_pylist()))
        place = np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"))
        ids, _ = _picked(known, place[pieces.indices.to_numpy()])
        return ids, np.append(np.flatnonzero(self.begins_word[ids]), len(ids))

    def encode_all(self, texts: pa.Array) -> Ids:
        """Ids of all texts as unsigned 32-bit integers; null is empty."""
        texts = texts.fill_null("")
        strings = texts.to_pylist()
        cut = [self._can_be_cut(text) for text in strings]
        # A text is its beginning (the first word, or all of it if it can't be cut) and the words after that.
        beginnings = self._whole([text.partition(" ")[0] if ok else text for text, ok in zip(strings, cut)])
        words = pc.split_pattern(pc.if_else(pa.array(cut, pa.bool_()), texts, ""), " ")
        bounds = np.cumsum([0, *pc.list_value_length(words).to_pylist()])
        later = np.ones(bounds[-1], bool)
        later[bounds[:-1]] = False
        coded = words.flatten().filter(pa.array(later)).dictionary_encode()
        parts = np.empty(len(later), np.int64)
        parts[later] = coded.indices.to_numpy()
        parts[~later] = len(coded.dictionary) + np.arange(len(texts))
        ids, ends = _picked(_chained(self._words(coded.dictionary), beginnings), parts)
        return ids, ends[bounds]

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit integers."""
        return self.encode_all(pa.array([text]))[0].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, as loading a vocabulary takes long; a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        rows = max(1, int(len(texts) * size / max(texts.nbytes, size)))
        for low in range(0, len(texts), rows):
            yield batch.slice(low, rows)
