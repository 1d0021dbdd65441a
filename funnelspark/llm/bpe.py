"""Byte-pair encoding of many pre-tokens at once with numpy arrays.

The symbols of all pre-tokens lie in one flat array.  Each step finds the lowest-rank pair of
every pre-token and merges its occurrences in all of them together, until no pre-token has a
pair left that the vocabulary merges.  The symbols that survive are the tokens.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import regex

# White space as the tokenizer files define it; str.split() also cuts at the four separators
# U+001C to U+001F, which are ordinary characters there.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[^{_SPACE}]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_NO_RANK = np.iinfo(np.int32).max
# Chunks whose tokens a worker remembers; beyond that it starts anew, which only costs time.
REMEMBERED_CHUNKS = 800_000
# Symbols merged together in one array.
MERGE_SYMBOLS = 2_000_000


def chunks(text: str) -> list[str]:
    """The pieces of a text between white space; no token reaches across them."""
    return _CHUNK.findall(text) if _SEPARATORS.search(text) else text.split()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordVocabulary:
    """A lower-casing word vocabulary with end-of-word symbols, read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError(f"{path}: expected byte-pair encoding with an end-of-word suffix")
        end, vocab = model["end_of_word_suffix"], model["vocab"]
        self.first = np.array([vocab[s] for s in byte_symbols()], np.int32)
        self.last = np.array([vocab[s + end] for s in byte_symbols()], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        split = next(
            p["pattern"]["Regex"]
            for p in spec["pre_tokenizer"]["pretokenizers"]
            if p["type"] == "Split"
        )
        self._words = regex.compile(split)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self._width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, 0).astype(np.int32)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self._known: dict[str, np.ndarray] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``_NO_RANK`` where the vocabulary has none."""
        wanted = left.astype(np.int64) * self._width + right
        at = np.searchsorted(self._keys, wanted)
        return np.where(self._keys[at] == wanted, self._ranks[at], _NO_RANK)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge ragged sequences; returns the surviving symbols and each sequence's count."""
        counts = lengths.astype(np.int64).copy()
        if not len(symbols):
            return symbols, counts
        names = np.flatnonzero(lengths)
        size = counts[names]
        done_names, done_symbols = [], []
        ends = np.cumsum(size) - 1
        rank = np.full(len(symbols), _NO_RANK, np.int32)
        rank[:-1] = self._rank(symbols[:-1], symbols[1:])
        rank[ends] = _NO_RANK
        while len(names):
            starts = np.cumsum(size) - size
            lowest = np.minimum.reduceat(rank, starts)
            open_ = lowest != _NO_RANK
            if not open_.all():
                kept = np.repeat(open_, size)
                counts[names[~open_]] = size[~open_]
                done_names.append(np.repeat(names[~open_], size[~open_]))
                done_symbols.append(symbols[~kept])
                symbols, rank = symbols[kept], rank[kept]
                names, size, lowest = names[open_], size[open_], lowest[open_]
                if not len(names):
                    break
            hit = rank == np.repeat(lowest, size)
            at = np.flatnonzero(hit)
            # In a run of overlapping occurrences ("aaa") every second one is merged.
            fresh = np.ones(len(at), bool)
            fresh[1:] = np.diff(at) != 1
            if not fresh.all():
                run_start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
                at = at[(at - run_start) % 2 == 0]
            symbols[at] = self._merged[rank[at]]
            rank[at] = rank[at + 1]
            gone = np.zeros(len(symbols), bool)
            gone[at + 1] = True
            owner = np.repeat(np.arange(len(names)), size)
            size = size - np.bincount(owner[at], minlength=len(names))
            keep = ~gone
            place = np.cumsum(keep) - 1
            symbols, rank, owner = symbols[keep], rank[keep], owner[keep]
            touched = np.zeros(len(symbols), bool)
            touched[place[at]] = True
            touched[:-1] |= touched[1:].copy()
            changed = np.flatnonzero(touched)
            inner = changed[changed + 1 < len(symbols)]
            inner = inner[owner[inner] == owner[inner + 1]]
            rank[changed] = _NO_RANK
            rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        order = np.argsort(np.concatenate(done_names), kind="stable")
        return np.concatenate(done_symbols)[order], counts

    def _pre_tokens(self, names: list[str]) -> tuple[list[str], np.ndarray, list[int]]:
        """Pre-tokens of the chunks in order, how many each has, and the special ids.

        A special string's place among the pre-tokens holds an empty string.
        """
        # No chunk holds a line feed, so all of them are normalised as one text.  The capital
        # sigma is lowered by itself: str.lower() would make it a final one at a word's end.
        joined = unicodedata.normalize("NFC", "\n".join(names)).replace("\u03a3", "\u03c3")
        flat: list[str] = []
        counts: list[int] = []
        special: list[int] = []
        for name, low in zip(names, joined.lower().split("\n")):
            if low.isalpha():
                flat.append(low)
                counts.append(1)
                continue
            before = len(flat)
            if "<|" in name and self._special.search(name):
                for part in self._special.split(name):
                    if part in self.special:
                        flat.append("")
                        special.append(self.special[part])
                    elif part:
                        flat.extend(self._pre_tokens([part])[0])
            else:
                flat.extend(self._words.findall(low))
            counts.append(len(flat) - before)
        return flat, np.array(counts, np.int64), special

    def _learn(self, new: Iterable[str]) -> None:
        """Encode chunks not met before, a bounded number of symbols at a time."""
        names: list[str] = []
        pending = 0
        for chunk in new:
            names.append(chunk)
            pending += len(chunk) + 1
            if pending >= MERGE_SYMBOLS:
                self._encode(names)
                names, pending = [], 0
        if names:
            self._encode(names)

    def _encode(self, names: list[str]) -> None:
        flat, per_chunk, special = self._pre_tokens(names)
        # Pre-tokens hold no white space, so line feeds can mark their ends.
        joined = np.frombuffer(("\n".join(flat) + "\n").encode("utf-8"), np.uint8)
        breaks = np.flatnonzero(joined == 10)[: len(flat)]
        lengths = np.diff(breaks, prepend=-1) - 1
        symbols = self.first[joined]
        ends = breaks[lengths > 0] - 1
        symbols[ends] = self.last[joined[ends]]
        ids, counts = self.merge(symbols[joined != 10], lengths)
        if special:
            empty = np.flatnonzero(lengths == 0)
            ids = np.insert(ids, (np.cumsum(counts) - counts)[empty], special)
            counts[empty] = 1
        tokens = np.concatenate([[0], np.cumsum(counts)])
        bounds = (4 * tokens[np.concatenate([[0], np.cumsum(per_chunk)])]).tolist()
        data = ids.astype(np.int32).tobytes()
        self._known.update(
            (name, data[start:stop]) for name, start, stop in zip(names, bounds, bounds[1:])
        )

    def _chunk_tokens(self, texts: list[str]) -> list[list[bytes]]:
        split = [chunks(text) for text in texts]
        distinct = set().union(*split)
        new = distinct - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED_CHUNKS:
            self._known, new = {}, distinct
        self._learn(new)
        get = self._known.__getitem__
        return [list(map(get, found)) for found in split]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        return [np.frombuffer(b"".join(t), np.int32) for t in self._chunk_tokens(texts)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        return [sum(map(len, t)) // 4 for t in self._chunk_tokens(texts)]


@functools.lru_cache(maxsize=2)
def word_vocabulary(path: str) -> WordVocabulary:
    """The vocabulary of a tokenizer file, read once per Python worker."""
    return WordVocabulary(path)


def tokenizer_file(folder: str | None, name: str) -> str:
    """The path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
