"""Quality rules on lines: drop documents that are little more than a site's boilerplate.

Boilerplate shows across documents, not within one: a navigation bar or a
licence line recurs on many pages of one host.  Lines are normalised and
hashed, the distinct pages that hold each line are counted per host, and lines
above the host's limit are taken out.  A document with too little left is
rejected.

Everything is a DataFrame expression.  What is written and counted is a hash, a
length and a place per line; the texts are read again only to take lines out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import NOT_SPACE, whole_text, words
from tidewatch.sources.tables import materialise

WINDOW = 8


def repeated_word_count(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once in ``windows`` (one hash per start word)."""
    by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def starts(ordered: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)["h"] == x["h"]
            after = F.get(ordered, i + 1)["h"] == x["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.array_sort(F.transform(F.filter(ordered, repeated), lambda x: x["at"]))

    def cover(at: Column) -> Column:
        # Each start adds the words up to the next start, at most a whole window; the last adds a window.
        gaps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: total + g)

    # One-element arrays name an intermediate value, so that it is computed once and not at every use.
    named = F.transform(F.array(by_hash), starts)
    return F.get(F.transform(named, cover), F.lit(0))


def text_measures(text: Column) -> list[tuple[str, Column]]:
    """(name, expression) of the measures of one text; ``w``, ``win`` and ``raw`` are columns computed before."""
    lines = F.filter("raw", lambda line: line.rlike(NOT_SPACE))
    return [
        ("n_words", F.size("w").cast("long")),
        ("word_chars", F.aggregate("w", F.lit(0).cast("long"), lambda total, x: total + F.char_length(x))),
        ("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")),
        ("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")),
        ("n_repeat_words", F.when(F.size(F.array_distinct("win")) == F.size("win"), F.lit(0).cast("long"))
         .otherwise(repeated_word_count(F.col("win")))),
    ]


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                 max_share: float = 0.05, min_pages: int = 10, min_left: float = 0.2, min_words: int = 20,
                 max_repeat_percent: int = 30) -> DataFrame:
    """Measure every document, give its verdict and take out its boilerplate; one row per row of ``docs``.

    A line is boilerplate when more than ``max_share`` of its host's pages and
    at least ``min_pages`` of them hold it.  Copies of a page count once: pages
    of one host with the same lines in the same order are one page.  A document is
    rejected if it has fewer than ``min_words`` words, if repeated passages
    cover more than ``max_repeat_percent`` percent of them, or if less than
    ``min_left`` of its characters remain without boilerplate.

    ``text_col`` is returned without its boilerplate lines; the other lines are unchanged.

    Null and empty texts have no words and are rejected.  Documents without a
    host form one host.  Repeated rows each get their own verdict.
    """
    text = F.col("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                       whole_text(F.col(text_col)).alias("text"))
    # Rows that agree in all three have the same result, so these keys bring it back to its text.
    keys = [F.xxhash64("id", "host", "text").alias("key"), F.hash("text", "host", "id").alias("key2")]
    split = rows.select(
        "row", "id", "host", "text", words(text).alias("w"), F.split(text, "\n").alias("raw"),
        F.transform(F.split(F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")), "\n"),
                    lambda x: F.trim(x)).alias("normal"))
    hashed = split.select(
        "row", "id", "host", "text", "w", "raw",
        F.when(F.size("w") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("w") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("w", i, WINDOW))))
        .otherwise(F.array().cast("array<bigint>")).alias("win"),
        F.filter(F.transform("normal", lambda x, i: F.struct(
            F.xxhash64(x).alias("h"), F.char_length(x).alias("n"), i.alias("at"))), lambda x: x["n"] > 0).alias("lines"))
    page = F.xxhash64(F.transform("lines", lambda x: x["h"]))
    measured = materialise(hashed.select(
        "row", *keys, "host", *[e.alias(name) for name, e in text_measures(text)], page.alias("page"), "lines"),
        "line-quality")

    pages = measured.groupBy("host", "page").agg(F.min_by(F.transform("lines", lambda x: x["h"]), "row").alias("lines"))
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    frequent = materialise(
        pages.select("host", F.explode(F.array_distinct("lines")).alias("h"))
        .groupBy("host", "h").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages)
        .join(hosts, "host").filter(F.col("n") > F.col("pages") * F.lit(max_share)).select("host", "h"), "boilerplate")
    removed = (measured.select("row", "host", F.explode("lines").alias("line"))
               .select("row", "host", F.col("line.h").alias("h"), F.col("line.n").alias("n"), F.col("line.at").alias("at"))
               .join(frequent, ["host", "h"]).groupBy("row")
               .agg(F.sum("n").alias("boilerplate_chars"), F.collect_list("at").alias("places")))

    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    failed = (F.col("n_words") < min_words) | \
        (F.col("n_repeat_words") * 100 > F.col("n_words") * F.lit(max_repeat_percent))
    taken = F.coalesce(F.col("boilerplate_chars"), F.lit(0).cast("long"))
    judged = (measured.withColumn("line_chars", chars).drop("lines", "page", "host").join(removed, "row", "left")
              .select("key", "key2", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      failed.alias("base_failed"),
                      (~failed & (F.col("line_chars") - taken >= F.col("line_chars") * F.lit(min_left))).alias("kept"),
                      taken.alias("boilerplate_chars"), "line_chars", "places").dropDuplicates(["key", "key2"]))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("places", i)), "\n")
    return rows.select("id", "text", *keys).join(judged, ["key", "key2"], "left").select(
        F.col("id").alias(id_col), *[c for c in judged.columns if c not in ("key", "key2", "places")],
        F.when(F.col("places").isNull(), F.col("text")).otherwise(left).alias(text_col))
