"""Finding benchmark questions in documents, also with other numbers and names.

Numbers, units and names become typed placeholders, so a question and its
re-parameterised copies share one template.  Runs of template words are
hash-joined between documents and benchmark.  Where a question has
placeholders, the values a document puts into them must be consistent: equal
values stay equal.  All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import lookup

# Words per template window.
WINDOW = 8

# The fewest words of a question that can be found.
SHORTEST = 4

# The share of a question's windows that a document must hold.
COVERAGE = 0.5

# Marks before placeholder values, from a range that text has no letters in.
NUMBER, UNIT, NAME = "\ue001", "\ue002", "\ue003"
MARKS = NUMBER + UNIT + NAME

# Units that may follow a number.
UNITS = (
    "kg|g|mg|tons?|pounds?|km|m|cm|mm|miles?|feet|foot|inch|inches|yards?|l|ml|litres?|liters?|gallons?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?|kmh|mph"
)


def marked(text: Column) -> Column:
    """Lower-case words with one space between, numbers, units and names marked.

    A name is a capitalised word inside a sentence.  A number is always
    followed by a unit, which may be empty.  Each pattern looks back only
    from a character that can match, which keeps it fast.
    """
    text = F.regexp_replace(text, r"[.,:](?<=\p{N}.)(?=\p{N})", "_")
    text = F.regexp_replace(text, r"(\p{Lu}(?<=[\p{Ll},;] .)\p{Ll}+)", f"{NAME}$1")
    number = rf"(\p{{N}}(?<![\p{{L}}\p{{N}}_].)[\p{{N}}_]*)(?: ?({UNITS})\b)?"
    text = F.regexp_replace(text, number, f" {NUMBER}$1 {UNIT}$2 ")
    return F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}_{MARKS}]+", " "))


def _template_words(rows: DataFrame) -> DataFrame:
    """The template of ``rows(key, text)`` as ``key, w``: its words, placeholders without their values."""
    template = F.regexp_replace(marked(F.col("text")), f"([{MARKS}])[^ ]*", "$1")
    return rows.select("key", F.split(template, " ").alias("w"))


def _code(length: int) -> Column:
    """The hash of the words from ``at`` on; what lies beyond the text's end doesn't count."""
    return F.xxhash64(*(F.get("w", F.col("at") + k) for k in range(length)))


def template_windows(rows: DataFrame, lengths: Sequence[int] = (WINDOW,)) -> DataFrame:
    """The hash of every run of template words of the given lengths in ``rows(key, text)``.

    Returns ``key``, ``at`` (the first word's number from 0) and ``code``.
    """
    last = F.size("w") - min(lengths)
    at = F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at")
    placed = _template_words(rows).select("key", "w", at)
    if len(lengths) == 1:
        return placed.select("key", "at", _code(lengths[0]).alias("code"))
    # The codes come before their own explode, so the words don't travel with every row.
    codes = [F.when(F.col("at") + n <= F.size("w"), _code(n)).alias(f"code_{n}") for n in lengths]
    each = placed.select("key", "at", *codes)
    return each.select("key", "at", F.explode(F.array_compact(F.array(*each.columns[2:]))).alias("code"))


def question_windows(items: DataFrame, window: int = WINDOW, shortest: int = SHORTEST) -> DataFrame:
    """The windows of benchmark questions: ``item, place, code, length, windows`` (how many each has).

    A question of fewer than ``window`` words is one window of its own length.
    Windows of placeholders alone say nothing and are left out.
    """
    words = _template_words(items).where(F.size("w") >= shortest)
    places = F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))).alias("at")
    length = F.least(F.size("w"), F.lit(window)).alias("length")
    plain = F.exists(F.slice("w", F.col("at") + 1, F.col("length")), lambda w: ~w.isin(*MARKS))
    found = words.select("key", "w", length, places).where(plain).select("key", "at", _code(window).alias("code"), "length")
    counts = found.groupBy("key").agg(F.count("*").cast("int").alias("windows"))
    return found.join(counts, "key").withColumnsRenamed({"key": "item", "at": "place"})


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    coverage: float = COVERAGE,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark question, with the question.

    Returns one row per document and question: the two ids, ``coverage`` (the
    share of the question's template windows found) and ``changed`` (whether a
    number, unit or name differs).  A question of fewer than ``window`` words
    must be there as a whole and unchanged.  Null texts match nothing, nor do
    questions of fewer than SHORTEST words, which any text may hold by chance, or
    of placeholders alone.  Repeated questions under different ids each get their
    row; ids must be unique in either table.
    """
    docs = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("key"), F.col(text_column).alias("text"))
    asked = question_windows(items, window).checkpoint()
    # Mostly one length; a benchmark with short questions has up to window - SHORTEST more.
    lengths = [r["length"] for r in asked.select("length").distinct().collect()] or [window]
    hits = lookup(template_windows(docs, lengths), asked.drop("length"), ["code"])

    # Windows of one occurrence of a question keep their distance.
    shift = (F.col("at") - F.col("place")).alias("shift")
    found = hits.groupBy("key", "item", "windows", shift).agg(F.collect_set("place").alias("places")).checkpoint()

    said = lookup(docs, found.select("key").distinct(), ["key"]).select("key", F.split(marked(F.col("text")), " ").alias("said"))
    asks = items.select(F.col("key").alias("item"), F.split(marked(F.col("text")), " ").alias("asked"))
    both = lookup(found.join(said, "key"), asks, ["item"])
    end = F.size("asked") - 1
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, F.least(p + (window - 1), end)))))
    slots = F.filter(covered, lambda i: F.substring(F.get("asked", i), 1, 1).isin(*MARKS))
    values = F.transform(
        slots, lambda i: F.struct(F.get("asked", i).alias("asked"), F.get("said", i + F.col("shift")).alias("said"))
    )
    is_short = (F.size("asked") < window).alias("is_short")
    filled = both.select("key", "item", "windows", "places", is_short, F.array_distinct(values).alias("values"))

    one_to_one = F.size("values") == F.size(F.array_distinct(F.col("values.asked")))
    same = F.forall("values", lambda v: v["asked"] == v["said"])
    matched = filled.where(one_to_one & (~F.col("is_short") | same)).groupBy("key", "item", "windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"), F.max(same).alias("same")
    )
    share = F.col("n") / F.col("windows")
    return matched.where(share >= coverage).select(
        F.col("key").alias(id_column), F.col("item").alias(item_column), share.alias("coverage"), (~F.col("same")).alias("changed")
    )
