"""Encoding texts with a ``tokenizers`` file, each distinct piece once.

Both supported kinds of tokenizer end a token wherever white space begins, so a
text's ids are the ids of its pieces one after another, and words that come again
need no second run of the merge rules. Pieces are found and looked up for many texts at
once, by the hash of their bytes; Python handles only those not seen before. A worker
remembers a bounded number of pieces, from one task to the next. Texts with rare white
space or control characters, on which the pieces may disagree with the tokenizer, are
encoded whole, and so is everything for tokenizers of another kind.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from loanlab.llm.texts import NOT_SPACE, SpanHasher, runs, utf8_bytes

REMEMBERED = 500_000

#: The split rule of word tokenizers: contractions, letters, single digits, other marks.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Marks that such a rule parts from the letters before them.
MARKS = b".,;:!?*%$#&"

_RARE = re.compile(r"[^\S \n]|[\x1c-\x1f\x85]")
_NOT_PLAIN_SPACE = np.ones(256, bool)
_NOT_PLAIN_SPACE[[0x20, 0x0A]] = False
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[list(MARKS)] = True


def _whole(texts: list[str | None], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filled = np.flatnonzero(np.diff(offsets))
    return offsets[filled], offsets[filled + 1]


def _spaced(texts: list[str | None], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that begin with the white space before them."""
    _, ends, first = runs(data, offsets, _NOT_PLAIN_SPACE)
    ends = np.union1d(ends, offsets[1:][np.diff(offsets) > 0])
    for k in [k for k, t in enumerate(texts) if t and _RARE.search(t)]:
        ends = ends[(ends <= offsets[k]) | (ends >= offsets[k + 1])]
    return np.concatenate([[0], ends])[: len(ends)], ends


def _words(texts: list[str | None], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words without the white space; marks that follow a letter begin a new piece."""
    starts, ends, _ = runs(data, offsets, NOT_SPACE)
    cuts = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1
    cuts = np.setdiff1d(cuts, offsets, assume_unique=True)
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


class PieceEncoder:
    """Token ids as little-endian unsigned 32-bit integers, without added special tokens."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the unit of parallel work
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.split, self.encode = _whole, self._encoded
        self._forget()
        rules = json.loads(definition)
        before = rules.get("pre_tokenizer") or {}
        added = rules.get("added_tokens") or []
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            return
        if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space"):
            if not rules.get("normalizer"):
                self.split = _spaced
        elif (before.get("pretokenizers") or [{}])[0].get("pattern") == {"Regex": WORD_RULE}:
            if any(c in t["content"].encode() for c in MARKS for t in added):
                return
            self.split = _words
            if rules["model"].get("end_of_word_suffix"):
                self.encode = self._encoded_words
                ending = rules["model"]["end_of_word_suffix"]
                self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
                self.ends_word[[i for t, i in rules["model"]["vocab"].items() if t.endswith(ending)]] = True

    def _forget(self) -> None:
        """Sorted piece hashes, where each piece's ids begin in ``flat`` and how many there are."""
        self.hashes = np.zeros(0, np.uint64)
        self.begin = self.size = np.zeros(0, np.int64)
        self.flat = np.zeros(0, "<u4")

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded_letters(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words of letters only, many to a call; word ends show in the ids."""
        groups = [words[k : k + 200] for k in range(0, len(words), 200)]
        out: list[np.ndarray] = []
        for group, ids in zip(groups, self._encoded([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            # The tokenizer's idea of a letter may differ from Python's; the count of word ends tells.
            out += np.split(ids, ends)[:-1] if len(ends) == len(group) else self._encoded(group)
        return out

    def _encoded_words(self, words: list[str]) -> list[np.ndarray]:
        plain = [w.isalpha() and (w.isascii() or normalize("NFC", w.lower()).isalpha()) for w in words]
        letters = iter(self._encoded_letters([w for w, p in zip(words, plain) if p]))
        other = iter(self._encoded([w for w, p in zip(words, plain) if not p]))
        return [next(letters if p else other) for p in plain]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids = self.encode(pieces)
        size = np.array([len(i) for i in ids], np.int64)
        begin = len(self.flat) + np.cumsum(size) - size
        self.flat = np.concatenate([self.flat, *ids])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begin, self.size = (
            np.insert(old, place, new) for old, new in ((self.hashes, hashes), (self.begin, begin), (self.size, size))
        )

    def _places(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The place of every piece in the memory, and how many pieces precede each text."""
        data, offsets = utf8_bytes(pa.array(texts, pa.large_string()))
        starts, ends = self.split(texts, data, offsets)
        hashes, at, piece = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(self.hashes) + len(new) > self.remembered:
            self._forget()
            new = np.arange(len(hashes))
        if len(new):
            view = memoryview(data)
            self._learn(hashes[new], [str(view[a:b], "utf-8") for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
        return np.searchsorted(self.hashes, hashes)[piece], np.searchsorted(starts, offsets)

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. Null is an empty text."""
        place, first = self._places(texts)
        size = self.size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        found = self.flat[np.repeat(self.begin[place] - ends[:-1], size) + np.arange(ends[-1])]
        return [found[a:b] for a, b in zip(ends[first[:-1]].tolist(), ends[first[1:]].tolist())]

    def counts(self, texts: list[str | None]) -> list[int]:
        place, first = self._places(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.size[place])])[first]).tolist()


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer, with what earlier tasks made it remember."""
    return PieceEncoder(definition)
