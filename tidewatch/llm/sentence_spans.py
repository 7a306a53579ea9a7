"""Remove passages that earlier documents already hold, found by runs of whole sentences.

Every run of a few consecutive sentences is hashed.  Hashes are joined over the
whole corpus, the first place of each run (by id, then position) is kept, and
sentences that any later copy of a run covers are cut.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import whole_text
from tidewatch.sources.tables import materialise

SENTENCE_END = re.compile(r"[.!?,;:]+\s+|\n\s*|[。！？，；：、]+\s*")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese: scripts that put no spaces between words.
NO_SPACES = (r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
             r"\U00020000-\U0003FFFF")
LETTER = re.compile(f"[{NO_SPACES}]")
UNIT = re.compile(rf"[{NO_SPACES}]\s*|[^\s{NO_SPACES}]+\s*")
LONG = 12  # words, or letters of scripts without spaces


@lru_cache(maxsize=1 << 16)
def unit_hash(unit: str) -> int:
    return zlib.crc32(unit.strip().lower().encode())


def inner_ends(text: str, start: int, end: int) -> list[int]:
    """Places to cut a long piece: after each word whose hash is the least among its two neighbours on either side.

    They depend on the words around them alone, so copies are cut alike wherever they stand.
    """
    if end - start <= LONG:
        return []
    units = [(m.end(), unit_hash(m.group())) for m in UNIT.finditer(text, start, end)]
    if len(units) <= LONG:
        return []
    h = [x for _, x in units]
    return [units[i][0] for i in range(2, len(h) - 2) if h[i] <= h[i - 1] and h[i] <= h[i + 1]
            and h[i] <= h[i - 2] and h[i] <= h[i + 2]]


def word_count(piece: str) -> int:
    """Words of a piece; two letters of a script without spaces count as one."""
    if piece.isascii() or not (letters := len(LETTER.findall(piece))):
        return len(piece.split())
    return len(LETTER.sub(" ", piece).split()) + (letters + 1) // 2


def sentences(text: str) -> list[str]:
    """The text cut after each sentence, clause or line; joined, the pieces are the text.

    A copied passage often starts and ends inside a sentence.  Clauses let it
    line up with its source soon after, and long pieces are cut by their content.
    """
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    outer = [0, *(e for e in ends if e < len(text)), len(text)]
    cuts = [0]
    for a, b in zip(outer, outer[1:]):
        cuts += inner_ends(text, a, b)
        cuts.append(b)
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def run_ends(sizes: list[int], run: int, min_words: int) -> list[int]:
    """For each sentence that starts a run, the end of the shortest run of ``run`` sentences and ``min_words`` words.

    ``sizes`` are the sentences' words.  A text of fewer sentences is one run if it has the words.
    """
    ends, end, words = [], 0, 0
    for start, size in enumerate(sizes):
        while end < len(sizes) and (end - start < run or words < min_words):
            words += sizes[end]
            end += 1
        if words < min_words or (start and end - start < run):
            break
        ends.append(end)
        words -= size
    return ends


def span_hashes(text: str, run: int, min_words: int) -> list[int]:
    """A hash for each run of sentences, by its first one; case and white space do not matter."""
    pieces = sentences(text)
    plain = [" ".join(s.lower().split()) for s in pieces]
    return [xxhash.xxh3_64_intdigest(" ".join(plain[i:end])) - (1 << 63)
            for i, end in enumerate(run_ends([word_count(s) for s in pieces], run, min_words))]


def cut_sentences(text: str, starts: list[int], run: int, min_words: int) -> tuple[str, int]:
    """The text without the sentences of the runs that begin at ``starts``, and how many those are."""
    pieces = sentences(text)
    ends = run_ends([word_count(s) for s in pieces], run, min_words)
    covered = {i for s in starts for i in range(s, ends[s])}
    left = [p for i, p in enumerate(pieces) if i not in covered]
    return "".join(left), len(pieces) - len(left)


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3,
                          min_words: int = 15) -> DataFrame:
    """Cut every sentence inside a run that an earlier place already holds.

    A run has at least ``run`` sentences and ``min_words`` words.

    Returns one row per row of ``docs``: its id, the ``text`` that is left
    and ``n_removed``, the sentences cut.  A whole copy of an earlier text is left
    empty.  Rows with the same id and text are one document.  Null counts as the
    empty text.
    """

    @F.arrow_udf("array<long>")
    def hashes(text: pa.Array) -> pa.Array:
        return pa.array([span_hashes(t.as_py(), run, min_words) for t in text], pa.list_(pa.int64()))

    @F.arrow_udf("text string, n_removed long")
    def cut(text: pa.Array, starts: pa.Array) -> pa.Array:
        rows = [cut_sentences(t.as_py(), s.as_py(), run, min_words) if s.is_valid else (t.as_py(), 0)
                for t, s in zip(text, starts)]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in rows], pa.string()),
                                           pa.array([n for _, n in rows], pa.int64())], ["text", "n_removed"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    rows = rows.select("id", F.xxhash64("id", "text").alias("key"), "text")
    # Written once: cutting and hashing sentences costs more than all that follows.
    hashed = materialise(rows.select("id", "key", hashes("text").alias("hashes")), "spans")
    spans = hashed.select("id", "key", F.posexplode("hashes").alias("at", "hash"))
    place = F.struct("id", "key", "at")
    first = spans.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeats = (spans.join(first.select("hash", "first"), "hash").filter(place != F.col("first"))
               .groupBy("id", "key").agg(F.collect_set("at").alias("starts")))
    # Written too, so that Spark knows its size and moves whole texts only where this table is large.
    repeats = materialise(repeats.select(F.col("id").alias("copy"), F.col("key").alias("copy_key"), "starts"), "repeats")
    same = (F.col("key") == F.col("copy_key")) & F.col("id").eqNullSafe(F.col("copy"))
    return (rows.join(repeats, same, "left").select("id", cut("text", "starts").alias("cut"))
            .select(F.col("id").alias(id_col), "cut.text", "cut.n_removed"))
