"""Personal data: fixed patterns, and terms that give a protected entity away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form, and secrets such as access keys by the information they carry: long
strings in which letters and digits keep alternating. Each different value is a
protected entity. The words around its
mentions are then weighed over the whole corpus: a term discloses an entity as
far as its occurrences are occurrences next to that entity, P(entity | term).
Occurrences with the same words around them are copies and count as one.
From one half on the term is generalised (replaced by a placeholder), from nine
tenths on it is removed, wherever it stands.

A single mention proves nothing, as every word next to it would be suspect, and
neither do copies of one text. So a term must stand next to the entity in at
least three different surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.storage import staged
from starledger.llm.words import ALPHANUMERIC, Words, mixed, row_runs, text_bytes, words_of

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("general", "remove", "secret")
KIND_NUMBER = {name: k for k, name in enumerate((*KINDS, *ADDED_KINDS))}
GENERALISE, REMOVE = 0.5, 0.9
LEAST_SURROUNDINGS = 3
NEAR_WORDS, NEAR_CHARACTERS = 6, 120
# Marks kept for the terms looked for in one pass over the texts, in groups of 64.
PASS_GROUPS = 2_000_000

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
# Random strings change between letter and digit about every second to fourth character, words and dates hardly ever.
KEY_LIKE = re.compile("(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{20,}+")
CHANGE = re.compile("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
CHARACTERS_A_CHANGE = 8
TERM = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")

Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and a domain with a dot; each @ is looked at once, so long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Every four parts of a dotted chain of numbers, all at most 255."""
    for chain in DOTTED.finditer(text):
        parts = chain[0].split(".")
        start = chain.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k: k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """(start, kind number, end) of all base finds, in order."""
    spans = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        spans += [(a, 1, b) for a, b in ip_addresses(text)]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((match.start(), 2, match.end()))
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def secrets(text: str) -> list[Span]:
    """Strings too random to be words: access keys, tokens, hashes."""
    return [(m.start(), KIND_NUMBER["secret"], m.end()) for m in KEY_LIKE.finditer(text)
            if CHARACTERS_A_CHANGE * len(CHANGE.findall(m[0])) >= len(m[0])]


def surroundings(text: str, start: int, end: int) -> list[tuple[str, int]]:
    """The nearest words on both sides of a mention, each with a hash of the words around it.

    ASCII capitals are made small; plain numbers are left out.
    """
    near = [min(NEAR_WORDS, len(TERM.findall(part)))
            for part in (text[max(0, start - NEAR_CHARACTERS): start], text[end: end + NEAR_CHARACTERS])]
    left, entity, right = (TERM.findall(part) for part in (
        text[max(0, start - 2 * NEAR_CHARACTERS): start], text[start:end], text[end: end + 2 * NEAR_CHARACTERS]))
    words = [w.encode().lower().decode() for w in left + entity + right]
    after = len(left) + len(entity)
    return [(words[k], _hash_of(words[max(0, k - NEAR_WORDS): k + NEAR_WORDS + 1]))
            for k in (*range(len(left) - near[0], len(left)), *range(after, after + near[1])) if not words[k].isdigit()]


def _hash_of(words: list[str]) -> int:
    return int.from_bytes(blake2b(" ".join(sorted(words)).encode(), digest_size=8).digest(), "big", signed=True)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    near = pa.struct([("term", pa.string()), ("around", pa.int64())])
    mention = pa.list_(pa.struct([("entity", pa.string()), ("terms", pa.list_(near))]))
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans, keys, mentions = [], [], []
        for value in batch.column(0):
            text = value.as_py() or ""
            found = base_spans(text)
            spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
            # A key inside a base find, such as a long mailbox name, is covered already.
            more = [(a, k, b) for a, k, b in secrets(text) if not any(x <= a and b <= y for x, _, y in found)]
            keys.append([{"start": a, "kind": k, "end": b} for a, k, b in more])
            found += more
            mentions.append([{"entity": text[a:b], "terms": [{"term": term, "around": around} for term, around in surroundings(text, a, b)]}
                             for a, _, b in found])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(spans, span), pa.array(keys, span), pa.array(mentions, mention)],
            names=["row", "id", "spans", "secrets", "mentions"])


def term_hashes(terms: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(terms, pa.string()))
    return words_of(data, offsets, ALPHANUMERIC).hash


def _around(words: Words, hit: np.ndarray) -> np.ndarray:
    """A hash of the words around each of the words numbered ``hit``, whatever their order."""
    total = np.append(np.uint64(0), np.cumsum(mixed(words.hash), dtype=np.uint64))
    row = words.row[hit]
    first = np.maximum(hit - NEAR_WORDS, np.searchsorted(words.row, row))
    last = np.minimum(hit + NEAR_WORDS + 1, np.searchsorted(words.row, row, side="right"))
    return mixed(total[last] - total[first])


def _term_marks(batches: Iterator[pa.RecordBatch], hashes: np.ndarray, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each of the terms with these (sorted) hashes, marks at places dealt by its surroundings.

    A term has 64 places for each of its ``groups``; surroundings that are equal share one.
    """
    start = np.append(0, np.cumsum(groups))
    marks = np.zeros(64 * start[-1], np.bool_)
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        for a, b in row_runs(offsets):
            words = words_of(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], ALPHANUMERIC)
            at = np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)
            hit = np.flatnonzero(hashes[at] == words.hash)
            at = at[hit]
            marks[64 * start[at] + (_around(words, hit) % (64 * groups[at]).astype(np.uint64)).astype(np.int64)] = True
    packed = np.packbits(marks).view(np.int64)
    used = np.flatnonzero(packed)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(hashes, groups)[used].view(np.int64)), pa.array(used), pa.array(packed[used])],
        names=["term", "place", "marks"])


def _occurrences(batches: Iterator[pa.RecordBatch], hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Where the terms with these (sorted) hashes stand, in code points, and a hash of the words around them."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        for a, b in row_runs(offsets):
            text, borders = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
            words = words_of(text, borders, ALPHANUMERIC)
            at = np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)
            hit = np.flatnonzero(hashes[at] == words.hash)
            points = np.append(0, np.cumsum((text & 0xC0) != 0x80))
            row = words.row[hit]
            start, end = (points[x[hit]] - points[borders[row]] for x in (words.start, words.end))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(a, b - a).take(pa.array(row)), pa.array(words.hash[hit].view(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(_around(words, hit).view(np.int64))],
                names=["row", "term", "start", "end", "around"])


def disclosing_terms(mentions: DataFrame) -> DataFrame:
    """(term, together): in how many different surroundings the term stands next to one entity, if they are enough."""
    return (mentions.select("entity", F.explode("terms").alias("near")).select("entity", "near.*").distinct()
            .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
            .where(F.col("together") >= LEAST_SURROUNDINGS)
            .groupBy("term").agg(F.max("together").alias("together")))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, base (spans of the fixed patterns), spans (those, secrets and disclosing terms).

    Spans are structs (start, kind, end) in order of start and kind, in code
    points, ``end`` exclusive; ``kind`` counts ``KINDS + ADDED_KINDS``. Null and
    empty texts have none. Rows that repeat an id are read one by one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"),
                       F.col(id_col).alias("id"))
    kind = rows.schema["id"].dataType.simpleString()
    span = "array<struct<start:int,kind:int,end:int>>"
    found = staged(rows.mapInArrow(_found, f"row bigint, id {kind}, spans {span}, secrets {span}, "
                                           "mentions array<struct<entity:string,terms:array<struct<term:string,around:bigint>>>>"),
                   "personal-data")
    terms = staged(disclosing_terms(found.select(F.explode("mentions").alias("m")).select("m.*")), "disclosing-terms")
    # Four places for each surrounding: where the marks are more than twice as many, P(entity | term) is below one half.
    groups = F.ceil(F.col("together") / 16)
    slices = -(-(terms.agg(F.sum(groups)).first()[0] or 0) // PASS_GROUPS)
    added = None
    for k in range(slices):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(slices)) == k).select("term", "together", groups.alias("n")).collect()
        if not part:
            continue
        hashes = term_hashes([r.term for r in part])
        together = spark.createDataFrame(
            [(int(h), r.together) for h, r in zip(hashes.view(np.int64), part, strict=True)], "term bigint, together bigint")
        # Most candidates are common words, so surroundings are estimated first and only likely terms are located.
        order = np.argsort(hashes)
        sizes = np.array([r.n for r in part], np.int64)[order]
        marks = rows.select("text").mapInArrow(
            lambda batches, wanted=hashes[order], sizes=sizes: _term_marks(batches, wanted, sizes),
            "term bigint, place bigint, marks bigint")
        least = (marks.groupBy("term", "place").agg(F.bit_or("marks").alias("marks"))
                 .groupBy("term").agg(F.sum(F.bit_count("marks")).alias("n")))
        likely = [r.term for r in least.join(together, "term").where(F.col("together") >= GENERALISE * F.col("n"))
                  .select("term").collect()]
        if not likely:
            continue
        wanted = np.sort(np.array(likely, np.int64).view(np.uint64))
        places = staged(rows.select("text", "row").mapInArrow(
            lambda batches, wanted=wanted: _occurrences(batches, wanted),
            "row bigint, term bigint, start int, end int, around bigint"), "term-places")
        share = F.col("together") / F.col("n")
        steps = (places.select("term", "around").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n"))
                 .join(together, "term").where(share >= GENERALISE)
                 .select("term", F.when(share >= REMOVE, KIND_NUMBER["remove"]).otherwise(KIND_NUMBER["general"]).alias("kind")))
        marked = (places.join(steps, "term").select("row", F.struct(
            "start", "kind", "end").alias("span")))
        added = marked if added is None else added.unionByName(marked)
    base = found.select("row", "id", F.col("spans").alias("base"), F.array_sort(F.concat("spans", "secrets")).alias("found"))
    if added is None:
        return base.select(F.col("id").alias(id_col), "base", F.col("found").alias("spans"))
    # A term inside another find is covered already. Equal rows share their places.
    added = added.distinct().groupBy("row").agg(F.collect_list("span").alias("added"))
    outside = F.filter("added", lambda x: ~F.exists("found", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return (base.join(added, "row", "left")
            .select(F.col("id").alias(id_col), "base",
                    F.array_sort(F.concat("found", F.coalesce(outside, F.array().cast(span)))).alias("spans")))


def sanitised(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets, or taken out if its kind is ``remove``."""
    if text is None:
        return None
    out, done = [], 0
    for start, kind, end in spans:
        name = (*KINDS, *ADDED_KINDS)[kind]
        if start >= done:
            out += [text[done:start], "" if name == "remove" else f"<{name}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
