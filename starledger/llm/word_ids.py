"""Token ids of texts by tokenizers that drop white space, with one look-up per word seen before."""

from __future__ import annotations

import json
import os

import numpy as np
from tokenizers import Tokenizer

# Words whose ids a worker keeps; the first ones seen are mostly the frequent ones.
KEPT_WORDS = 600_000


class WordEncoder:
    """``encode`` gives each text's ids, exactly as the tokenizer does without special tokens.

    Where spaces never reach a token, a text's ids are those of its words in a
    row, so each different word is encoded once. New words go through the
    tokenizer together, with a special token between them to tell them apart.
    Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        special = [(t.content, k) for k, t in self.tokenizer.get_added_tokens_decoder().items()
                   if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        alone = [self._ids(t) for t in ("a", "b", " ", "a b", " a  b ")]
        self.by_word = (bool(special) and not alone[2] and alone[3] == alone[4] == alone[0] + alone[1]
                        and self._ids("a\nb") == alone[3])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.special = [t for t, _ in special]
        self.ignores_case = self._ids("AZ") == self._ids("az")
        self.border = special[0][0] if special else ""
        self.is_border, self.ends_word = np.zeros((2, max(vocabulary.values(), default=0) + 1), bool)
        self.is_border[[k for _, k in special[:1]]] = True
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends_word[[k for t, k in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _words(self, text: str) -> list[str]:
        """Cut at spaces and line ends; ASCII capitals are made small if the tokenizer ignores case."""
        text = text.replace("\n", " ")
        if self.ignores_case:
            small = text.encode(errors="surrogatepass").lower().decode(errors="surrogatepass")
            text = text if "<" in text and any(t in small for t in self.special) else small
        return text.split(" ")

    def _cut(self, text: str, borders: np.ndarray, skip: int) -> list[bytes]:
        """Ids of a joined text, cut at tokens that ``borders`` marks; the last ``skip`` tokens of a part are left out."""
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = (np.flatnonzero(borders[ids]) + 1) * 4
        data = ids.tobytes()
        return [data[a:b - 4 * skip] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        found = {}
        # A word of letters is one run of tokens up to one that ends a word.
        letters = [w for w in words if w.isalpha()] if self.ends_word.any() else []
        if letters:
            parts = self._cut(" ".join(letters), self.ends_word, 0)
            if len(parts) == len(letters):
                found = dict(zip(letters, parts, strict=True))
        rest = [w for w in words if w not in found]
        odd = [w for w in rest if self.border in w]
        found.update((w, np.array(self._ids(w), np.uint32).tobytes()) for w in odd)
        rest = [w for w in rest if self.border not in w] if odd else rest
        found.update(zip(rest, self._cut("".join(w + self.border for w in rest), self.is_border, 1), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers in the machine's byte order."""
        if not self.by_word:
            return [np.array(e.ids, np.uint32).tobytes()
                    for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        split = [self._words(t) for t in texts]
        words, known = set().union(*split), self.known
        new = [w for w in words if w not in known]
        found = self._learn(new) if new else {}
        if len(known) + len(found) <= KEPT_WORDS:
            known.update(found)
        else:
            found.update((w, known[w]) for w in words if w in known)
            known = found
        return [b"".join([known[w] for w in words]) for words in split]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (JSON text), made once per process."""
    if definition not in _ENCODERS:
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]
