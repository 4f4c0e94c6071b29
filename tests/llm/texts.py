"""Made-up documents for the corpus tests: seeded random prose with planted odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, row string, size string, score string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioustrnlé") for _ in range(rng.randint(1, 7))) for _ in range(words))


def documents(spark, count: int = 60, seed: int = 5):
    """Prose with exact copies, near copies, a shared passage, null and empty texts, and clashing column names."""
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    texts: list[str | None] = [None, "", " \n\t ", "one", "two  words", "A b c", "x" * 3000, "na " * 700]
    while len(texts) < count:
        kind, text = rng.random(), sentence(rng, rng.choice([3, 30, 120, 400]))
        if kind < 0.2 and texts[-1]:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        elif kind < 0.35:
            text = rng.choice([t for t in texts if t])
        elif kind < 0.5:
            text = f"{text}\n{passage} {sentence(rng, 5)}\n{passage[:250]}"
        texts.append(text)
    rows = [(k, t, rng.choice(["en", None]), rng.choice(["a", "a", "a", "b", None]), "i", "r", "s", "c")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
