"""Quality scores by nearest-neighbour voting among labelled latent-semantic vectors.

A text's terms are character shapes (three neighbouring character classes:
capital, small letter, digit, space, line end, kinds of punctuation, beyond
ASCII), its words (hashed) and words that repeat one of the two before them.
Their square-rooted shares, weighted by how few labelled texts have them, are
projected onto the leading singular vectors of the labelled texts. Every text
is then compared with every labelled vector by exact cosine products, block by
block, and its nearest neighbours vote with their labels, weighted by
similarity.

The labelled sample is bounded (``sample_rows`` per label), so its vectors can
be sent to every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.words import NOT_SPACE, release_memory, row_runs, text_bytes, words_of

SAMPLE_ROWS = 1500
# Text bytes of one numpy run.
RUN_BYTES = 1 << 19
FACTORS = 32
NEIGHBOURS = 15
THRESHOLD = 0.3
# Singular vectors: how many more than needed are followed, the steps of a round, and the largest error, as a part of
# the largest value. What a step adds below NOTHING_NEW is rounding.
SPARE = 16
KRYLOV_STEPS, KRYLOV_ROUNDS = 12, 30
PRECISION, NOTHING_NEW = 1e-12, 1e-12

# Character classes: characters listed together share one.
CLASSES = [" ", "\n\t\r\v\f", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789",
           ".", ",", "!?", "|", "#*$%&<>@^~=+_\\/", "'\"()[]{}:;-`"]
OTHER = len(CLASSES)
CLASS_OF = np.full(256, OTHER, np.int64)
for _number, _characters in enumerate(CLASSES):
    CLASS_OF[list(_characters.encode())] = _number
SHAPES = (OTHER + 1) ** 3
WORD_TERMS = 512
TERMS = SHAPES + WORD_TERMS + 2


def term_shares(column: pa.Array) -> Iterator[np.ndarray]:
    """For runs of rows: the square root of each term's share in each text (zeros for an empty text)."""
    data, offsets = text_bytes(column)
    for a, b in row_runs(offsets, RUN_BYTES, 1 << 9):
        rows, text, borders = b - a, data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
        out = np.zeros((rows, TERMS), np.float32)
        kind = CLASS_OF[text]
        row = np.repeat(np.arange(rows), np.diff(borders))
        shape = (kind[:-2] * (OTHER + 1) + kind[1:-1]) * (OTHER + 1) + kind[2:]
        same_row = row[:-2] == row[2:]
        counts = np.bincount((row[:-2] * SHAPES + shape)[same_row], minlength=rows * SHAPES).reshape(rows, SHAPES)
        out[:, :SHAPES] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        words = words_of(text, borders, NOT_SPACE)
        number = np.maximum(np.diff(words.row_start), 1)[:, None]
        at = words.row * WORD_TERMS + (words.hash >> np.uint64(32)).astype(np.int64) % WORD_TERMS
        out[:, SHAPES: SHAPES + WORD_TERMS] = np.sqrt(
            np.bincount(at, minlength=rows * WORD_TERMS).reshape(rows, WORD_TERMS) / number)
        for back in (1, 2):
            again = (words.hash[back:] == words.hash[:-back]) & (words.row[back:] == words.row[:-back])
            out[:, TERMS - back] = np.sqrt(np.bincount(words.row[back:][again], minlength=rows) / number[:, 0])
        yield out


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``block`` adds to the orthonormal columns of ``basis``."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), 1e-300)
    left, size, _ = np.linalg.svd(block - basis @ (basis.T @ block), full_matrices=False)
    left = left[:, size > NOTHING_NEW]
    # What rounding left of the basis is taken out in a second pass.
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def leading_directions(shares: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """The right singular vectors of ``shares * weight`` with the largest values, by block Krylov steps.

    At most ``count`` columns, fewer if the texts do not span as many. Only some
    hundred vectors are held at a time: the matrix of all term products and its
    full decomposition would take many times the memory of the sample.
    """
    terms, used = shares.shape[1], np.flatnonzero(shares.any(axis=0))
    shares, weight = shares[:, used], weight[used, None]
    parts = [slice(a, a + 256) for a in range(0, len(shares), 256)]

    def to_texts(by_term: np.ndarray) -> np.ndarray:
        return np.concatenate([shares[p].astype(np.float64) @ (weight * by_term) for p in parts])

    def to_terms(by_text: np.ndarray) -> np.ndarray:
        return weight * sum(shares[p].T.astype(np.float64) @ by_text[p] for p in parts)

    block = to_terms(np.random.default_rng(0).standard_normal((len(shares), count + SPARE)))
    basis, images = (np.empty((n, KRYLOV_STEPS * (count + SPARE))) for n in (len(used), len(shares)))
    for _ in range(KRYLOV_ROUNDS):
        size = 0
        for _ in range(KRYLOV_STEPS):
            block = _new_directions(block, basis[:, :size])
            if not block.shape[1]:
                break
            new = slice(size, size + block.shape[1])
            basis[:, new], images[:, new], size = block, to_texts(block), new.stop
            block = to_terms(images[:, new])
        values, mix = np.linalg.eigh(images[:, :size].T @ images[:, :size])
        values, mix = values[::-1][:count], mix[:, ::-1][:, :count + SPARE]
        block = basis[:, :size] @ mix
        found = block[:, :count]
        missed = to_terms(images[:, :size] @ mix[:, :count]) - found * values
        if not size or np.linalg.norm(missed, axis=0).max() <= PRECISION * values[0]:
            break
    out = np.zeros((terms, found.shape[1]))
    out[used] = found
    return out


class NeighbourVote:
    """Latent vectors and labels of the sample, and the projection that made them."""

    def __init__(self, shares: np.ndarray, labels: np.ndarray, factors: int = FACTORS, neighbours: int = NEIGHBOURS):
        rows = len(shares)
        weight = np.log((1 + rows) / (1 + (shares > 0).sum(axis=0))) + 0.1
        weight[SHAPES + WORD_TERMS:] = 1.0
        self.projection = (weight[:, None] * leading_directions(shares, weight, factors)).astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.neighbours = min(neighbours, rows)
        self.vectors = self.placed(shares)

    def placed(self, shares: np.ndarray) -> np.ndarray:
        latent = shares @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        cosine = self.placed(shares) @ self.vectors.T
        near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, :self.neighbours]
        likeness = np.take_along_axis(cosine, near, axis=1)
        # Far from linear, so that a close neighbour outweighs several distant ones.
        weight = 1 / (1.0001 - np.minimum(likeness, 1))
        votes = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.where(shares.any(axis=1), votes, self.labels.mean())


def _sample_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for shares in term_shares(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(shares)), pa.array([x.tobytes() for x in shares.astype(np.float16)])],
                names=["label", "shares"])
            done += len(shares)
    release_memory()


def fit_votes(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> NeighbourVote | None:
    """Vectors of at most ``sample_rows`` texts per label (0 and 1), chosen by a hash of their ids.

    Returns None when no labelled text is found.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = None
    for label in (0, 1):
        part = (usable.where(F.col(label_col) == label).select(F.col(id_col).alias("id"), F.lit(label).alias("label"))
                .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most two times sample_rows ids.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    shares, found = _collected(texts.select("label", "text").mapInArrow(_sample_shares, "label int, shares binary"))
    release_memory()
    return NeighbourVote(shares, found) if len(found) else None


def _collected(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sample's shares and labels, in the same order in every run, as rounding depends on it."""
    rows = sample.withColumn("order", F.xxhash64("shares")).toArrow().sort_by([("label", "ascending"), ("order", "ascending")])
    shares = text_bytes(rows["shares"])[0].view(np.float16).reshape(len(rows), TERMS)
    return shares.astype(np.float32), rows["label"].to_numpy().copy()


def quality_scores(docs: DataFrame, votes: NeighbourVote | None, text_col: str = "text",
                   columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all but the text by default) with ``score`` (0 to 1, higher: label 1 likelier).

    A null or empty text has no terms and gets the mean of all sampled labels.
    Without any labelled text every score is 0.5. Rows are scored one by one,
    repeated ones too; a column called score is replaced.
    """
    kept = [c for c in (columns or docs.columns) if c != "score" and (columns or c != text_col)]
    if votes is None:
        return docs.select(*kept, F.lit(0.5).alias("score"))
    read = list(dict.fromkeys([text_col, *kept]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shares in term_shares(batch.column(0)):
                rows = batch.slice(done, len(shares))
                yield pa.RecordBatch.from_arrays([*[rows.column(read.index(c)) for c in kept],
                                                  pa.array(votes.scores(shares).astype(np.float64))], names=[*kept, "score"])
                done += len(shares)
        release_memory()

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]
    return docs.select(*read).mapInArrow(scored, ", ".join([*types, "score double"]))
