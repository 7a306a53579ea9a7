"""Exact deduplication by sorting contents, so that equal texts lie next to each other.

Spark samples splitters from a short prefix and a hash of each normalised text
and deals the rows into ranges; each range is sorted externally, and a streaming
pass compares every text in full with the one before it.  The row id is the last
part of the splitters, so a text with very many copies spreads over neighbouring
ranges.  The pieces of such a group are joined afterwards from one row per range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.llm.columns import SPACES, whole_text
from tidewatch.sources.tables import materialise

PREFIX_BYTES = 32


def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted range by comparing each text with its neighbour."""
    part = TaskContext.get().partitionId()
    run, last, digest = -1, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("normal")
        new = np.ones(len(text), dtype=bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or text[0].as_buffer() != last
        runs = run + np.cumsum(new)
        firsts = [hashlib.sha256(text[int(i)].as_buffer()).hexdigest() for i in np.nonzero(new)[0]]
        names = [digest, *firsts]
        run, digest, last = int(runs[-1]), names[-1], pa.py_buffer(text[-1].as_buffer().to_pybytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(np.full(len(text), part, dtype=np.int32)), pa.array(runs),
             pa.array(names).take(pa.array(np.cumsum(new)))], names=["row", "range", "run", "text_sha256"])


def join_ranges(runs: DataFrame) -> DataFrame:
    """For each range, the group that its first run belongs to: an earlier range's last run if the texts are equal.

    One row per range, so one task can walk them in order.
    """
    order = Window.orderBy("range")
    ends = runs.groupBy("range").agg(F.max("run").alias("last_run"), F.min_by("text_sha256", "run").alias("first"),
                                     F.max_by("text_sha256", "run").alias("last"))
    ends = ends.withColumn("continues", F.coalesce(F.lag("last").over(order) == F.col("first"), F.lit(False)))
    # The group open at a range's end starts here, unless this range only continues its predecessor's.
    opened = F.when(~F.col("continues") | (F.col("last_run") > 0), F.struct("range", F.col("last_run").alias("run")))
    ends = ends.withColumn("open", F.last(opened, ignorenulls=True).over(order))
    return ends.select("range", F.when(F.col("continues"), F.lag("open").over(order)).alias("joined"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space; one row per row of ``docs``.

    Of a group stays the row with the most characters in its original text, then
    the one with the smallest id.  Of repeated rows exactly one is ``kept``.
    Null counts as the empty text, and all empty texts are one group.
    """
    text = whole_text(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("id"), F.char_length(text).cast("long").alias("chars"),
                        F.regexp_replace(text, SPACES, "").cast("binary").alias("normal"))
    keyed = keyed.withColumn("head", F.substring("normal", 1, PREFIX_BYTES)).withColumn("hash", F.xxhash64("normal"))
    ranged = (keyed.repartitionByRange("head", "hash", "id")
              .sortWithinPartitions("head", "hash", "normal", F.desc("chars"), "id")
              .select(F.struct("id", "chars").alias("row"), "normal"))
    schema = f"row {ranged.schema['row'].dataType.simpleString()}, range int, run long, text_sha256 string"
    # Written once: the row numbers given here must not change between the reads below.
    runs = materialise(ranged.mapInArrow(number_runs, schema).withColumn("at", F.monotonically_increasing_id()),
                       "content-sort")
    group = F.when(F.col("run") == 0, F.col("joined"))
    grouped = (runs.join(F.broadcast(join_ranges(runs)), "range")
               .withColumn("group", F.coalesce(group, F.struct("range", "run"))))
    best = F.min(F.struct((-F.col("row.chars")).alias("fewest"), F.col("row.id").alias("id"), F.col("at")))
    kept = grouped.groupBy("group").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    return grouped.join(kept, "group").select(
        F.col("row.id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("at") == F.col("best.at")).alias("kept"), "text_sha256")
