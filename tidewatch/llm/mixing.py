"""Mixing sources to target weights, block by block.

Every source gets a share of the output slots.  Its j-th block may not be placed
before slot ``floor((j - 1) / share)`` (its release) and must be placed by slot
``ceil(j / share)`` (its deadline).  Taking the released block with the earliest
deadline for each slot meets all deadlines, so after any number of slots each
source is less than one block away from its share.

With shares in whole parts the order repeats after as many slots as there are
parts.  Only that cycle is worked out, once for each set of sources that still
has blocks; each document then finds its slot by arithmetic.

Small sources are one entry of that plan.  Its slots are dealt among them by the
same rule, so each is less than one block away from its share of those slots.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.llm.columns import whole_text
from tidewatch.sources.tables import materialise

REST = "(other sources)"
BUCKETS = 1 << 16


def cycle(parts: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one cycle of ``sum(parts)`` slots, earliest deadline first."""
    total = sum(parts.values())
    waiting = [(0, source, 1) for source in sorted(parts)]
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {source: [] for source in parts}
    heapq.heapify(waiting)
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-j * total // parts[source]), source, j))
        _, source, j = heapq.heappop(ready)
        slots[source].append(slot)
        if j < parts[source]:
            heapq.heappush(waiting, (j * total // parts[source], source, j + 1))
    return slots


def phases(parts: dict[str, int], blocks: dict[str, int]) -> list[tuple[str, int, int, int, int, list[int]]]:
    """(source, first block, end block, first slot, cycle length, slots in the cycle) of each stretch.

    A stretch ends when a source runs out; the others then share its slots in
    proportion to their parts.
    """
    left = {s: n for s, n in blocks.items() if n > 0}
    done = dict.fromkeys(left, 0)
    start, out = 0, []
    while left:
        common = math.gcd(*(parts[s] for s in left))
        now = {s: parts[s] // common for s in left}
        slots, length = cycle(now), sum(now.values())
        end = min((n - 1) // now[s] * length + slots[s][(n - 1) % now[s]] + 1 for s, n in left.items())
        for s in list(left):
            placed = end // length * now[s] + sum(x < end % length for x in slots[s])
            out.append((s, done[s], done[s] + placed, start, length, slots[s]))
            done[s] += placed
            left[s] -= placed
            if not left[s]:
                del left[s]
        start += end
    return out


def pool_order(sources: list[tuple[str, int, int]]) -> Iterator[tuple[str, int]]:
    """(source, block) in the order of the pool's slots; ``sources`` are names, blocks and weights.

    Time runs at the pace at which each source gets its weight in blocks.  When a
    source runs out, the others share its slots in proportion to their weights.
    """
    total, now = sum(weight for _, _, weight in sources), 0.0
    waiting = [(0.0, name, 0, blocks, weight) for name, blocks, weight in sources]
    ready: list[tuple[float, str, int, int, int]] = []
    leaving = sorted(((blocks / weight, weight) for _, blocks, weight in sources), reverse=True)
    heapq.heapify(waiting)
    while waiting or ready:
        # A source counts until its last deadline, also if its last block came earlier.
        while leaving and leaving[-1][0] <= now * (1 + 1e-9):
            total -= leaving.pop()[1]
        step = 1 / total if total else math.inf
        while waiting and waiting[0][0] < now + step * (1 - 1e-6):
            _, name, block, blocks, weight = heapq.heappop(waiting)
            heapq.heappush(ready, ((block + 1) / weight, name, block, blocks, weight))
        if not ready:
            now = waiting[0][0]
            continue
        release, name, block, blocks, weight = heapq.heappop(ready)
        yield name, block
        now += step
        if block + 1 < blocks:
            heapq.heappush(waiting, (release, name, block + 1, blocks, weight))


def deal_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of every block of the pooled sources."""
    sources = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    start = 0
    for dealt in batched(pool_order(sources), 10_000):
        names, blocks = zip(*dealt)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(blocks, pa.int64()),
             pa.array(range(start, start + len(dealt)), pa.int64())], names=["name", "block", "place"])
        start += len(dealt)


def tempered_parts(docs: DataFrame, source_col: str = "source", power: float = 0.5, named: int = 100,
                   resolution: int = 1000) -> dict[str, int]:
    """Target parts that lift small sources: each source's share goes with its row count to ``power``.

    The ``named`` largest sources get parts each, if their share is at least one
    part of ``resolution``.  All others are pooled under :data:`REST`, with the sum
    of their shares.  So the driver sees at most ``named`` counts and a total.
    """
    counts = docs.groupBy(whole_text(F.col(source_col)).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "source").limit(named).collect()
    every = counts.agg(F.count(F.lit(1)).alias("sources"), F.sum(F.pow("n", F.lit(power))).alias("size")).first()
    sizes = {r["source"]: x for r in top if (x := r["n"] ** power) * resolution >= every["size"]}
    if len(sizes) < every["sources"]:
        sizes[REST] = every["size"] - sum(x for s, x in sizes.items() if s != REST)
    return {s: max(1, round(resolution * x / every["size"])) for s, x in sizes.items()}


def mix_sources(docs: DataFrame, parts: dict[str, int], id_col: str = "doc_id", source_col: str = "source",
                block_rows: int = 32, power: float = 0.5) -> DataFrame:
    """Give every document its place in a stream that follows the target weights.

    ``parts`` are whole numbers per source; sources without an entry (null reads
    as the empty name) are pooled and share ``parts[REST]`` or 1, each in proportion
    to its row count to ``power``.  Each source is shuffled by a hash of its ids and
    cut into blocks of ``block_rows`` documents.

    Returns ``row`` (the whole input row as a struct), ``mix_source``, ``block``,
    ``slot`` (the block's place in the stream) and ``slot_row`` (the place within
    the block).  No row is dropped or repeated.
    """
    if any(not isinstance(p, int) or p < 1 for p in parts.values()):
        raise ValueError("parts must be whole numbers of at least 1")
    shares = {REST: 1} | parts
    named = F.when(F.col("name").isin(*parts), F.col("name")).otherwise(F.lit(REST)) if parts else F.lit(REST)
    hashed = F.xxhash64(F.col(id_col))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       whole_text(F.col(source_col)).alias("name"), hashed.alias("hash"),
                       F.shiftrightunsigned(hashed, 48).alias("bucket"))
    # A source's rows are counted per hash bucket, so that no task has to number a whole source.
    counts = materialise(rows.groupBy("name", "bucket").agg(F.count(F.lit(1)).alias("n")), "mix-counts")
    before = counts.select("name", "bucket", (F.sum("n").over(
        Window.partitionBy("name").orderBy("bucket")) - F.col("n")).alias("before"))
    sources = counts.groupBy("name").agg(F.sum("n").alias("n")).select(
        named.alias("mix_source"), "name", F.ceil(F.col("n") / block_rows).alias("blocks"),
        F.round(F.pow("n", F.lit(power)) * 1e6).cast("long").alias("weight"))
    sizes = {r["mix_source"]: r["n"]
             for r in sources.groupBy("mix_source").agg(F.sum("blocks").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        phases(shares, sizes), "mix_source string, first long, end long, start long, length long, slots array<long>")

    in_bucket = Window.partitionBy("name", "bucket").orderBy("hash", f"row.`{id_col}`")
    numbered = (rows.withColumn("nth", F.row_number().over(in_bucket) - 1).join(before, ["name", "bucket"])
                .withColumn("nth", F.col("nth") + F.col("before"))
                .withColumn("block", F.floor(F.col("nth") / block_rows)).withColumn("mix_source", named))
    if REST in sizes:
        # One task deals the pool's slots: it sees a row per pooled source and makes one per block, never a document.
        pool = (sources.filter(F.col("mix_source") == REST).select("name", "blocks", "weight").repartition(1)
                .mapInArrow(deal_pool, "name string, block long, place long"))
        numbered = (numbered.join(pool, ["name", "block"], "left")
                    .withColumn("block", F.coalesce("place", "block")).drop("place"))
    # The plan has a row for each named source and stretch: at most the square of the number of parts.
    placed = numbered.join(F.broadcast(plan), ["mix_source"]).filter("block >= first and block < end")
    step = F.col("block") - F.col("first")
    per_cycle = F.size("slots")
    return placed.select(
        "row", "mix_source", "block",
        (F.col("start") + F.floor(step / per_cycle) * F.col("length")
         + F.get("slots", (step % per_cycle).cast("int"))).alias("slot"),
        (F.col("nth") % block_rows).alias("slot_row"))
