"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs suit one language or site and misjudge the next. Here every
document gets a few ratios (symbols, repeated lines, capitals ...), a KLL
quantile sketch per language and source learns how each ratio is usually
spread there, and a document is rejected when a ratio lies far outside that
spread. Sketches merge, so small groups lean on that of their language without
another pass over the texts.

Everything is a built-in Spark expression. Each document is measured within
its row; only one sketch per group and task is shuffled.

Defined cases: a null or empty text has no words and fails the base rules; a
null language or source is a group of its own; repeated rows are measured
each; an empty table gives an empty result. Columns beside the id, text,
language and source are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import saved

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: The ratios compared with their group's usual spread (a high value is bad), each with the
#: least spread assumed, which keeps a group of like documents from rejecting a stray symbol.
RATIOS = {"symbol_ratio": 0.015, "mark_ratio": 0.015, "capital_ratio": 0.05, "dup_line_ratio": 0.15}


@dataclass(frozen=True)
class Limits:
    """How far from its group's usual spread a ratio may lie.

    A ratio is rejected above ``q75 + fences * max(q75 - q25, least spread)``. A group of
    fewer than ``least_documents`` has only part of them, and that part is the weight of its
    own limit; its language's limit has the rest.
    """

    fences: float = 4.0
    least_documents: int = 200


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often a lambda in ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def _windows(words: Column) -> Column:
    """The hash of every run of eight words."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(hashes, lambda h: F.transform(
        starts, lambda i: F.xxhash64(F.slice(h, i, WINDOW)))))


def _covered_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more.

    Sorting brings equal hashes together, so the cost is n log n even for a
    text that repeats one line throughout.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

    starts = F.sort_array(F.transform(_let(pairs, repeated), lambda x: x["i"]))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(starts, nothing, lambda seen, i: F.struct(
        (seen["words"] + i + WINDOW - F.greatest(i, seen["end"])).alias("words"),
        (i + WINDOW).alias("end")))["words"]


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """One row per document: id, language, source, counts and ratios."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    frame = docs.select(F.col(id_column).alias("doc_id"), F.col(language_column).alias("lang"),
                        F.col(source_column).alias("source"), text.alias("_text"),
                        F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, SPACE_RUN)).alias("_words"))
    frame = frame.withColumns({"_windows": _windows(F.col("_words")),
                               "_lines": F.filter(F.split("_text", "\n"),
                                                  lambda x: F.btrim(x, F.lit(SPACES)) != "")})
    covered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                     _covered_words(F.col("_windows")))
    long = "bigint"
    frame = frame.select(
        "doc_id", "lang", "source",
        F.size("_words").cast(long).alias("n_words"),
        F.length(F.array_join("_words", "")).cast(long).alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast(long).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast(long).alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast(long).alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        F.regexp_count("_text", F.lit(r"(?<!\S)\|(?!\S)")).alias("_bars"),
        F.regexp_count("_text", F.lit(r"[!?]")).alias("_marks"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("_capitals"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    # A bar that stands alone divides the columns of a table.
    frame = frame.withColumn("_symbols", F.col("n_symbols") - F.col("_bars"))
    return frame.withColumns({
        "symbol_ratio": share("_symbols", "word_chars"),
        "mark_ratio": share("_marks", "word_chars"),
        "capital_ratio": share("_capitals", "word_chars"),
        "dup_line_ratio": share("n_dup_lines", "_n_lines"),
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    }).drop("_n_lines", "_symbols", "_bars", "_marks", "_capitals")


def thresholds(measures: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per language and source: the highest accepted value of each ratio.

    The sketches are built from the documents that pass the base rules.
    """
    groups = measures.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS])
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(r).alias(f"_{r}") for r in RATIOS])
    groups = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))

    def highest(ratio: str) -> Column:
        def limit(sketch: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            return high + limits.fences * F.greatest(high - low, F.lit(RATIOS[ratio]))

        own = F.least(F.col("n") / F.lit(float(limits.least_documents)), F.lit(1.0))
        return own * limit(ratio) + (1 - own) * limit(f"_{ratio}")

    return groups.select("lang", "source", *[highest(r).alias(f"max_{r}") for r in RATIOS])


def judged(docs: DataFrame, limits: Limits = Limits(), **columns: str) -> DataFrame:
    """The measures of every document with ``kept``: it passes the base rules
    and none of its ratios exceeds its group's threshold."""
    measures = saved(measured(docs, **columns), "quality-measures")
    most = thresholds(measures, limits).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measures.join(most, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for ratio in RATIOS:
        within = within & F.coalesce(F.col(ratio) <= F.col(f"max_{ratio}"), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & within).drop("_lang", "_source")


def without_rejected(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with their own columns.

    Rows are told apart by ``doc_id``: rows that share an id go together if
    one of them is rejected, and rows without an id stay.
    """
    rejected = judged(docs, limits).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
