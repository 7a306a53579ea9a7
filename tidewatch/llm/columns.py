"""Column expressions and small table helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.sources.tables import materialise

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def whole_text(text: Column) -> Column:
    """The text itself, with null read as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The text's runs of characters other than ASCII white space, in order."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def id_share(id_col: Column, parts: int) -> Column:
    """A repeatable number from 0 to ``parts - 1`` for each id (null counts as the empty id)."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % F.lit(parts)


def in_stored_order(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` as ``row``, ``file`` and ``row_index``, and a table of each file's first position (``file``, ``start``).

    Spark packs files into partitions by size, so only file names and row indexes
    tell in which order a sorted table was written.  A table that does not come
    from files is written first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = materialise(df, "ordered")
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    # One row per file, so one task can add them up.
    part = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).try_cast("long")
    counts = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    return rows, counts.select("file", (F.sum("n").over(Window.orderBy(part, "file")) - F.col("n")).alias("start"))


def without_rejected(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` less the rows that ``judge`` does not keep, with its own columns in their order.

    ``judge`` gets the columns ``key`` and ``text`` and returns ``key`` and ``kept``.  A key is the row's
    id and its place in the stored table, so it orders rows by id and still tells repeated rows and rows
    without an id apart.
    """
    rows, _ = in_stored_order(docs)
    rows = rows.withColumn("file", F.xxhash64("file"))
    verdicts = judge(rows.select(F.struct(F.col("row")[id_col].alias("id"), "file", "row_index").alias("key"),
                                 F.col("row")[text_col].alias("text")))
    # Written, so that Spark knows its size: it sends a short list to the rows, and moves the rows only for a long one.
    rejected = materialise(verdicts.filter(~F.col("kept")).select("key.file", "key.row_index"), "rejected")
    return rows.join(rejected, ["file", "row_index"], "left_anti").select("row.*")
