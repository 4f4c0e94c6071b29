"""Token ids of many texts with a ``tokenizers`` file, reusing the ids of words seen before."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

# Words whose ids a worker keeps; the first ones seen are mostly the frequent ones.
KEPT_WORDS = 400_000
# New words that go through the tokenizer as one text.
JOINED_WORDS = 100
# White space of all scripts but the space itself.
GAP = r"\t-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
SPACE_BEFORE_SPACE = rf" (?:[ {GAP}]|\z)"
# White space before anything but a space or a word: its characters may share a token.
LONG_GAP = rf"[ {GAP}][{GAP}]"
# Letters of Latin scripts, which every version of Unicode counts as letters.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_LETTERS = "".join(c for c in map(chr, range(0x250)) if re.match(f"[{LATIN}]", c))
# How byte-level vocabularies write each byte: as its Latin-1 character where that is visible, else beyond U+0100.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + k for k, b in enumerate(sorted(set(range(0x100)) - set(VISIBLE)))}
SPACE_LETTER = chr(BYTE_LETTERS.pop(0x20))


@dataclass
class Runs:
    """Stretches of one array of ids."""

    ids: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @staticmethod
    def of(lists: list[list[int]]) -> Runs:
        size = np.array([len(x) for x in lists], np.int64)
        ids = np.concatenate([np.empty(0, np.uint32), *[np.array(x, np.uint32) for x in lists]])
        return Runs(ids, np.cumsum(size) - size, size)

    @staticmethod
    def chained(runs: list[Runs]) -> Runs:
        before = np.cumsum([0] + [len(r.ids) for r in runs])
        return Runs(np.concatenate([r.ids for r in runs]),
                    np.concatenate([r.start + b for r, b in zip(runs, before.tolist(), strict=False)]),
                    np.concatenate([r.size for r in runs]))

    def take(self, which: np.ndarray) -> np.ndarray:
        """The ids of the chosen stretches, one after the other."""
        size = self.size[which]
        ends = np.cumsum(size)
        at = np.repeat(self.start[which] - ends + size, size)
        at += np.arange(len(at))
        return self.ids[at]

    def arrays(self) -> list[np.ndarray]:
        return [self.ids[a: a + n] for a, n in zip(self.start.tolist(), self.size.tolist(), strict=True)]


class TextEncoder:
    """``encode`` gives each text's ids, as the tokenizer does without special tokens.

    A byte-level tokenizer with the usual split pattern never joins what a
    space followed by another character separates, nor what a single line end
    does, so texts are split there and each different word is encoded once. Every
    text that this does not hold for, and every other kind of tokenizer, takes
    the direct way. With ``plain_special`` the text of a special token is ordinary text.
    """

    def __init__(self, definition: str, plain_special: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_special
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        added = parts.get("added_tokens", [])
        self.by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                        and not splitter.get("add_prefix_space") and not parts.get("normalizer")
                        and not [t for t in added if not t.get("special")])
        self.special = [] if plain_special else [t["content"] for t in added]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.vocabulary_size = max(vocabulary.values(), default=0) + 1
        # Tokens that start with a space or a line end, as byte-level vocabularies write them.
        self.starts = {first: np.zeros(self.vocabulary_size, bool) for first in " \n"}
        for first, letter in ((" ", SPACE_LETTER), ("\n", "Ċ")):
            self.starts[first][[number for token, number in vocabulary.items() if token.startswith(letter)]] = True
        # The same model for words that are written with its own letters already.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = CharDelimiterSplit(" ")
        # The words met so far, and their ids in a row.
        self.known = pa.array(["\n"], pa.large_string())
        self.known_ids = self._direct(["\n"])

    def _direct(self, texts: list[str]) -> Runs:
        return Runs.of([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _split(self, texts: list[str]) -> Iterator[tuple[str, str | None]]:
        """The first word as it is, and the others, to be read with a space before them or with the line end they start with."""
        column = pa.array(texts, pa.large_string())
        whole, gaps = (pc.match_substring_regex(column, x).to_pylist() for x in (SPACE_BEFORE_SPACE, LONG_GAP))
        for text, is_whole, has_gap in zip(texts, whole, gaps, strict=True):
            if not self.by_word or is_whole or any(t in text for t in self.special):
                yield text, None
            else:
                first, space, rest = (text if has_gap else text.replace("\n", " \n")).partition(" ")
                yield first, rest if space else None

    def _cut(self, ids: np.ndarray, first: str) -> Runs:
        """The ids of joined words, cut where a token starts with ``first``."""
        start = np.flatnonzero(self.starts[first][ids])
        return Runs(ids, start, np.diff(start, append=len(ids)))

    def _letter_words(self, words: list[str]) -> Runs:
        """The ids of words of letters with a space before each: these need no search for split points."""
        joined = [" ".join(words[k: k + JOINED_WORDS]) for k in range(0, len(words), JOINED_WORDS)]
        joined = [t if t.isascii() else t.encode().decode("latin-1").translate(BYTE_LETTERS) for t in joined]
        encoded = self.letters.encode_batch_fast([SPACE_LETTER + t.replace(" ", f" {SPACE_LETTER}") for t in joined],
                                                 add_special_tokens=False)
        return self._cut(Runs.of([e.ids for e in encoded]).ids, " ")

    def _new_words(self, words: pa.Array) -> Runs:
        plain = pc.match_substring_regex(words, f"^[{LATIN}]+$").to_numpy(zero_copy_only=False)
        listed = words.to_numpy(zero_copy_only=False)
        other = np.flatnonzero(~plain)
        # A line end within a word belongs to a longer gap and stays with it.
        is_line = np.array([w[:1] == "\n" and w.count("\n") == 1 and len(w.split()) == 1 and not w[1:2].isspace()
                            for w in listed[other]], bool)
        ascii_only = pc.string_is_ascii(words).to_numpy(zero_copy_only=False)
        lines, spaced = other[is_line], other[~is_line]
        letters = np.concatenate([np.flatnonzero(plain & ascii_only), np.flatnonzero(plain & ~ascii_only)])
        found = Runs.chained([self._cut(self._direct(["".join(listed[lines])]).ids, "\n"),
                              self._cut(self._direct(["".join([" " + w for w in listed[spaced]])]).ids, " "),
                              self._letter_words(listed[letters].tolist())])
        order = np.argsort(np.concatenate([lines, spaced, letters]))
        return Runs(found.ids, found.start[order], found.size[order])

    def _distinct(self, words: pa.Array) -> Runs:
        """The ids of different words."""
        # Letters and the signs after them never share a token.
        stems = pc.ascii_rtrim(words, punctuation)
        cut = pc.match_substring_regex(stems, f"^[{LATIN}]+$")
        stems = pc.if_else(cut, stems, words).dictionary_encode()
        signs = pc.if_else(cut, pc.utf8_ltrim(words, LATIN_LETTERS), "").dictionary_encode()
        place = pc.index_in(stems.dictionary, self.known)
        new = stems.dictionary.filter(place.is_null())
        place = pc.fill_null(place, -1).to_numpy().copy()
        place[place < 0] = len(self.known) + np.arange(len(new))
        ids = Runs.chained([self.known_ids, self._new_words(new)])
        if len(self.known) < KEPT_WORDS:
            self.known, self.known_ids = pa.concat_arrays([self.known, new]), ids
        stem, sign = place[stems.indices.to_numpy()], signs.indices.to_numpy() + len(ids.size)
        parts = Runs.chained([ids, self._direct(signs.dictionary.to_pylist())])
        size = parts.size[stem] + parts.size[sign]
        return Runs(parts.take(np.stack([stem, sign], axis=1).ravel()), np.cumsum(size) - size, size)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = list(self._split(texts))
        heads = self._direct([first for first, _ in split])
        if all(rest is None for _, rest in split):
            return heads.arrays()
        listed = pc.split_pattern(pa.array([rest for _, rest in split], pa.large_string()), " ")
        coded = listed.flatten().dictionary_encode()
        # Each text is its first word and the others.
        count = pc.fill_null(pc.list_value_length(listed), 0).to_numpy() + 1
        first = np.cumsum(count) - count
        part = np.empty(int(count.sum()), np.int64)
        others = np.ones(len(part), bool)
        others[first] = False
        part[first] = np.arange(len(texts))
        part[others] = coded.indices.to_numpy() + len(texts)
        runs = Runs.chained([heads, self._distinct(coded.dictionary)])
        size = np.add.reduceat(runs.size[part], first)
        return Runs(runs.take(part), np.cumsum(size) - size, size).arrays()


_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def encoder(definition: str, plain_special: bool = False) -> TextEncoder:
    """The worker's encoder for a tokenizer definition (JSON text), made once per process."""
    key = (definition, plain_special)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition, plain_special)
    return _ENCODERS[key]
