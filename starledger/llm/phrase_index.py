"""Benchmark decontamination with a distributed positional inverted index.

The training texts are indexed in blocks: for every block a sorted list of
terms with the positions at which each occurs. Benchmark items are then looked
up phrase by phrase (every run of ``width`` words; a shorter item is one
phrase): the postings of a phrase's rarest term give the possible places, and
each further term's postings, moved by its offset in the phrase, keep those
where it stands too. With ``slack`` words of play per term the same lists give
proximity matches.

Only positions that can take part in a match are stored: those within a
stretch dense enough in benchmark terms to hold a whole phrase. The index
therefore follows the number of possible matches, not the length of the texts.
The benchmark is sent to the tasks in slices of a bounded number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.storage import staged
from starledger.llm.words import ALPHANUMERIC, release_memory, row_runs, text_bytes, words_of

WIDTH = 10
SLACK = 2
SLICE_WORDS = 1_000_000
HASHED_BYTES = 1 << 18


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        words = words_of(data, offsets, ALPHANUMERIC)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(words.row_start.astype(np.int32)),
                                                       pa.array(words.hash.view(np.int64)))],
            names=["item", "words"])


class Phrases:
    """The distinct phrases of a slice of benchmark items, as rows of term numbers, by phrase length."""

    def __init__(self, items: list[tuple[str | None, list[int]]], width: int):
        found: dict[tuple[int, ...], set[str | None]] = {}
        for item, words in items:
            for k in range(max(1, len(words) - width + 1) if words else 0):
                found.setdefault(tuple(words[k: k + width]), set()).add(item)
        self.terms = np.unique(np.array([w for phrase in found for w in phrase], dtype=np.int64).view(np.uint64))
        self.by_length: list[tuple[np.ndarray, list[list[str]]]] = []
        for length in sorted({len(phrase) for phrase in found}):
            same = [phrase for phrase in found if len(phrase) == length]
            numbers = np.searchsorted(self.terms, np.array(same, dtype=np.int64).view(np.uint64))
            self.by_length.append((numbers, [sorted(x for x in found[p] if x is not None) for p in same]))
        # Most words are no benchmark terms; the top bits of their hash already show it.
        self.first_look = np.zeros(1 << 16, bool)
        self.first_look[self.terms >> np.uint64(48)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The term number of each word, -1 for words outside the benchmark."""
        out = np.full(len(hashes), -1, np.int32)
        if not len(self.terms):
            return out
        maybe = np.flatnonzero(self.first_look[hashes >> np.uint64(48)])
        at = np.searchsorted(self.terms, hashes[maybe])
        known = self.terms[np.minimum(at, len(self.terms) - 1)] == hashes[maybe]
        out[maybe[known]] = at[known]
        return out

    def can_match(self, numbers: np.ndarray, slack: int) -> np.ndarray:
        """Words within a stretch that has enough of the terms of some phrase length to hold a phrase."""
        keep = np.zeros(len(numbers), bool)
        for phrases, _ in self.by_length:
            terms = np.zeros(len(self.terms) + 1, bool)
            terms[np.unique(phrases)] = True
            needed = min(len(set(p)) for p in phrases.tolist())
            span = min(phrases.shape[1] + 2 * slack, len(numbers))
            inside = np.append(0, np.cumsum(terms[numbers]))
            start = np.flatnonzero(inside[span:] - inside[:-span] >= needed) if span else []
            cover = np.zeros(len(numbers) + 1, np.int32)
            cover[start] += 1
            cover[np.asarray(start, np.int64) + span] -= 1
            keep |= (np.cumsum(cover[:-1]) > 0) & terms[numbers]
        return keep


def _term_numbers(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The term number of every word, and where each row's words start.

    Texts are hashed a little at a time, as that takes many times their memory; the numbers are small.
    """
    numbers, row_start = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
    for a, b in row_runs(offsets, HASHED_BYTES):
        words = words_of(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], ALPHANUMERIC)
        numbers.append(phrases.numbers(words.hash))
        row_start.append(row_start[-1][-1] + words.row_start[1:])
    return np.concatenate(numbers), np.concatenate(row_start)


def _indexed(batches: Iterator[pa.RecordBatch], phrases: Phrases, slack: int) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in row_runs(offsets):
            numbers, row_start = _term_numbers(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], phrases)
            position = np.flatnonzero(phrases.can_match(numbers, slack)).astype(np.int32)
            order = np.argsort(numbers[position], kind="stable")
            terms, first = np.unique(numbers[position][order], return_index=True)
            columns = [pa.array([block]), *[
                pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x))
                for x in (batch.column(0).slice(a, b - a), row_start.astype(np.int32), terms.astype(np.int32),
                          np.append(first, len(position)).astype(np.int32), position[order])]]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "ids", "row_start", "terms", "term_start",
                                                             "positions"])
            block += 1
    release_memory()


def _standing(postings: np.ndarray, wanted: np.ndarray, slack: int) -> np.ndarray:
    """Whether ``postings`` (sorted) has a position within ``slack`` of each wanted one."""
    at = np.searchsorted(postings, wanted - slack)
    return (at < len(postings)) & (postings[np.minimum(at, len(postings) - 1)] <= wanted + slack)


def _places(numbers: np.ndarray, counts: np.ndarray, lists: dict[int, np.ndarray], row_start: np.ndarray,
            slack: int) -> np.ndarray:
    """Where a phrase starts: its terms' postings intersected from the rarest term on."""
    order = np.argsort(counts[numbers], kind="stable")
    start = lists[numbers[order[0]]].astype(np.int64) - order[0]
    for k in order[1:]:
        start = start[_standing(lists[numbers[k]], start + k, slack)]
        if not len(start):
            return start
    row = np.searchsorted(row_start, start, side="right") - 1
    inside = (start >= 0) & (start + len(numbers) <= row_start[np.minimum(row + 1, len(row_start) - 1)])
    return start[inside]


def _looked_up(batches: Iterator[pa.RecordBatch], phrases: Phrases, slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            ids = batch.column(1)[k].values
            row_start, terms, term_start, positions = (
                batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in range(2, 6))
            counts = np.zeros(len(phrases.terms), np.int64)
            counts[terms] = np.diff(term_start)
            lists = {t: positions[a:b] for t, a, b in zip(terms.tolist(), term_start, term_start[1:])}
            ends = np.zeros(row_start[-1] + 1, np.int64)
            exact: list[set[str]] = [set() for _ in ids]
            near: list[set[str]] = [set() for _ in ids]
            for numbers, items in phrases.by_length:
                for w in np.flatnonzero(counts[numbers].min(axis=1) > 0):
                    places = {0: _places(numbers[w], counts, lists, row_start, 0)}
                    np.add.at(ends, places[0], 1)
                    np.add.at(ends, places[0] + numbers.shape[1], -1)
                    if slack:
                        places[slack] = _places(numbers[w], counts, lists, row_start, slack)
                    for play, start in places.items():
                        for row in set((np.searchsorted(row_start, start, side="right") - 1).tolist()):
                            (near if play else exact)[row].update(items[w])
            hit = np.flatnonzero(np.cumsum(ends[:-1]) > 0)
            row = np.searchsorted(row_start, hit, side="right") - 1
            borders = np.append(0, np.cumsum(np.bincount(row, minlength=len(ids)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), batch.column(0)[k].as_py())), pa.array(np.arange(len(ids))), ids,
                 pa.array(np.diff(row_start).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(borders), pa.array((hit - row_start[row]).astype(np.int32))),
                 pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
                 pa.array([sorted(x) for x in near], pa.list_(pa.string()))],
                names=["block", "row", "id", "n_words", "hit", "items", "near_items"])
    release_memory()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", width: int = WIDTH,
                      slack: int = SLACK, slice_words: int = SLICE_WORDS) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_hit, items, near_items.

    ``n_hit`` counts the words inside any exact occurrence of a phrase,
    ``items`` names the benchmark items with such phrases (as strings, sorted)
    and ``near_items`` those with a phrase whose terms all stand within
    ``slack`` words of their places. Words are runs of digits, letters and
    characters beyond ASCII, ASCII capitals made small. Null and empty texts
    have no words; items without words match nothing; an item without an id
    marks words but is not named.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    items = staged(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
                   .mapInArrow(_item_words, "item string, words array<bigint>"), "benchmark-words")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    slices = max(1, -(-total // slice_words))
    found = None
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(slices)) == k)
        phrases = Phrases([(r.item, r.words) for r in part.collect()], width)
        index = staged(texts.mapInArrow(
            lambda batches, p=phrases: _indexed(batches, p, slack),
            f"block bigint, ids array<{id_type}>, row_start array<int>, terms array<int>, term_start array<int>, "
            "positions array<int>"), "phrase-index")
        matches = index.mapInArrow(
            lambda batches, p=phrases: _looked_up(batches, p, slack),
            f"block bigint, row bigint, id {id_type}, n_words bigint, hit array<int>, items array<string>, "
            "near_items array<string>")
        found = matches if found is None else found.unionByName(matches)
    if slices > 1:
        every = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
                 for c in ("hit", "items", "near_items")}
        found = found.groupBy("block", "row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                                                  *every.values())
    return found.select(F.col("id").alias(id_col), "n_words", F.size("hit").cast("long").alias("n_hit"),
                        "items", "near_items")
