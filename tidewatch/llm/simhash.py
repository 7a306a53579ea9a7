"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Two fingerprints that differ in at most three bits are found by meeting in the
middle.  The 64 bits form four quarters, and each quarter in turn is masked.  One
of the differing bits can always be hidden by a mask, which leaves at most two:
one flip on either side brings both fingerprints to the same value.  So each
fingerprint emits, per mask, itself and its 48 one-bit variants: 196 keys instead
of the 2,081 of a full ball of radius two.  Keys are shuffled, and fingerprints
that meet at a key are checked for their real distance.

Equal fingerprints are one row here, so copies cost nothing.  Of the fingerprints
that meet at a key only as many links are kept as connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import whole_text
from tidewatch.llm.components import component_labels
from tidewatch.sources.tables import materialise

SEED = 42
MASKS = 4
REACH = 3  # the greatest distance that four masks and one flip on either side can bridge
PORTION = 1 << 16  # shingles whose bits are held at once
FINGERPRINTS_PER_TASK = 25_000  # each becomes 196 keys, about 2 KB
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: each bit is set if it is set in over half the hashes of its word shingles."""
    tokens = text.translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1)
    n = max(1, len(tokens) - shingle + 1)
    starts = np.concatenate(([0], ends[:n - 1])).tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, PORTION):
        spans = zip(starts[at:at + PORTION], stops[at:at + PORTION])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the 64 bits as a signed long."""

    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes(), shingle) for t in text], pa.int64())

    return docs.select(F.col(id_col).alias("id"), simhash(whole_text(F.col(text_col))).alias("fp"))


def variants(fp: Column) -> Column:
    """Under each mask, the fingerprint and all its one-bit variants."""
    quarter = 64 // MASKS

    def under(mask: int) -> Column:
        seen = [b for b in range(64) if b // quarter != mask]
        kept = np.array([sum(1 << b for b in seen)], dtype=np.uint64).view(np.int64)[0]
        flips = [0, *(int(x) for x in (np.uint64(1) << np.array(seen, dtype=np.uint64)).view(np.int64))]
        masked = fp.bitwiseAND(F.lit(int(kept)))
        return F.transform(F.array(*[F.lit(x) for x in flips]), lambda flip: masked.bitwiseXOR(flip))

    return F.concat(*[under(mask) for mask in range(MASKS)])


def links_at_key(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one key wherever steps of at most ``distance`` bits do."""
    links, left = [], fps
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            here, front = front[0], front[1:]
            near = np.bitwise_count(left ^ here) <= distance
            links += [(int(here), int(x)) for x in left[near]]
            front, left = np.concatenate((front, left[near])), left[~near]
    return links


def meet(distance: int):
    """Streaming pass over keys in order: verified links between fingerprints that share a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate((keys, batch.column("key").to_numpy()))
                fps = np.concatenate((fps, batch.column("fp").to_numpy().view(np.uint64)))
            cut = np.nonzero(np.diff(keys))[0] + 1
            # The last key may go on in the next batch.
            whole = len(keys) if batch is None else (int(cut[-1]) if len(cut) else 0)
            starts = np.concatenate(([0], cut[cut < whole])).astype(np.int64)
            sizes = np.diff(np.concatenate((starts, [whole])))
            twos = starts[sizes == 2]
            a, b = fps[twos], fps[twos + 1]
            near = np.bitwise_count(a ^ b) <= distance
            found = np.stack((a[near], b[near]), axis=1).view(np.int64)
            more = [x for s, n in zip(starts[sizes > 2], sizes[sizes > 2]) for x in links_at_key(fps[s:s + n], distance)]
            if more:
                found = np.concatenate((found, np.array(more, dtype=np.uint64).view(np.int64)))
            found = np.unique(found, axis=0) if len(found) else found
            keys, fps = keys[whole:], fps[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = REACH) -> DataFrame:
    """Fingerprint every document and group those linked by at most ``distance`` differing bits.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that a chain of links reaches.
    Null and empty texts have fingerprint zero and link like any other.
    """
    if not 0 <= distance <= REACH:
        raise ValueError(f"distance must be between 0 and {REACH}")
    marked = materialise(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    # Fingerprints are few bytes before they multiply, so tasks are sized by their number.
    tasks = -(-marked.count() // FINGERPRINTS_PER_TASK) or 1
    keyed = marked.select("fp").distinct().repartition(tasks, "fp").select(F.explode(variants(F.col("fp"))).alias("key"), "fp")
    links = (keyed.repartition("key").sortWithinPartitions("key")
             .mapInArrow(meet(distance), "a long, b long").distinct())
    labels = component_labels(links)
    labelled = marked.join(labels, F.col("fp") == F.col("node"), "left").select(
        "id", "fp", F.coalesce("label", "fp").alias("label"))
    least = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    return labelled.join(least, "label").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
