"""Quality rules with thresholds learnt from the corpus.

Fixed counts (length, repeated runs of words) reject what is no text at all.
All further limits adapt: each measure's quartiles are taken from mergeable
quantile sketches per language and source, the sources' sketches are merged
into one per language, and a document is rejected when a measure lies far
outside the middle half both for its source and for its language.

How far is counted in quartile distances, of a fixed size at least. Where texts
are more alike than that, the limit is a fixed distance from their quartiles.

Everything here is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.storage import staged

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A limit lies this many spreads (distance of the quartiles) beyond a quartile.
SPREADS = 4.0
# Measures with limits, and the least spread each is given: texts of one kind can be almost equal.
MEASURES = {"word_length": 0.5, "symbols_per_word": 0.05, "capital_share": 0.04, "repeated_lines": 0.12}
SKETCH_SIZE = 1000
ADDED = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed",
         "kept", *MEASURES)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _joined_with_later(step: int) -> Column:
    """Each hash of ``__run`` combined with the one ``step`` places on, as far as there is one."""
    return F.transform(F.slice("__run", F.lit(1), F.greatest(F.size("__run") - step, F.lit(0))),
                       lambda x, i: F.xxhash64(x, F.get(F.col("__run"), i + step)))


def with_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` without its text, plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_capitals."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c != text_col and c not in ADDED]
    words = F.filter(F.split(text, SPACE_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    out = docs.select(
        *others, F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        _count_of(text, CAPITALS).cast("long").alias("n_capitals"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("__run"), lines.alias("__lines"))
    out = out.withColumns({
        "n_words": F.size("__run").cast("long"), "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long")}).drop("__lines")
    # Hashes of 2, 4 and then 8 words in a row, each made of two of the shorter runs.
    step = 1
    while step < WINDOW:
        out = out.withColumn("__run", _joined_with_later(step))
        step *= 2
    # Places of the runs that occur twice or more: equal neighbours in sorted order.
    ordered = F.array_sort(F.transform("__run", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    repeats = F.size("__run") > F.size(F.array_distinct("__run"))
    out = out.withColumn("__run", F.when(repeats, ordered))
    same = F.filter("__run", lambda x, i: (x["run"] == F.get(F.col("__run"), i + 1)["run"])
                    | F.coalesce(x["run"] == F.get(F.col("__run"), F.when(i > 0, i - 1))["run"], F.lit(False)))
    out = out.withColumn("__run", F.when(F.col("__run").isNotNull(), F.array_sort(F.transform(same, lambda x: x["at"]))))
    # Each place covers eight words, or up to the next place.
    covered = F.aggregate("__run", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda state, at: F.struct(
        (state["n"] + F.least(F.lit(WINDOW), at - state["last"])).alias("n"), at.alias("last")), lambda state: state["n"])
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__run")


def _limits(measured: DataFrame, keys: list[str]) -> DataFrame:
    """The keys with, per measure, the lowest and highest value that is still normal for the source or the language."""
    sketches = measured.groupBy(*keys).agg(*[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])
    by_language = (sketches.groupBy(F.col(keys[0]).alias("__language"))
                   .agg(*[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(f"all_{m}") for m in MEASURES]))
    both = sketches.join(by_language, F.col(keys[0]).eqNullSafe(F.col("__language")))

    def normal(sketch: str, least_spread: float) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = SPREADS * F.greatest(high - low, F.lit(least_spread))
        return low - spread, high + spread

    limits = []
    for m, least in MEASURES.items():
        own, language = normal(m, least), normal(f"all_{m}", least)
        limits += [F.least(own[0], language[0]).alias(f"__low_{m}"), F.greatest(own[1], language[1]).alias(f"__high_{m}")]
    return both.select(*[F.col(k).alias(f"__{k}") for k in keys], *limits)


def judged_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """``docs`` without its text, with counts, ``base_failed`` and ``kept``.

    Columns that already have the name of an added one are replaced. Null texts
    have no words and fail like empty ones. Null languages and
    sources are groups like others. Repeated rows are judged alike.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    keys = [lang_col, source_col]
    counted = staged(
        with_counts(docs, text_col)
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                    | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumns({"word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
                      "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
                      "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}), "counts")
    # A row per language and source.
    limits = staged(_limits(counted.where(~F.col("base_failed")), keys), "limits")
    joined = counted.join(limits, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys], "left")
    normal = F.lit(True)
    for m in MEASURES:
        normal = normal & F.coalesce(F.col(m).between(F.col(f"__low_{m}"), F.col(f"__high_{m}")), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & normal).drop(
        *[f"__{k}" for k in keys], *[f"__{end}_{m}" for end in ("low", "high") for m in MEASURES])
