"""Finding license notices in texts by an exact set-similarity join.

A notice counts as found where a block of text holds nearly all of its distinct
words.  Blocks are as long as two notices and start every notice's length, so a
notice lies whole in at least one of them, however its lines are broken.

To compare no block without need, the notices' words are put in one order, rarest
in the whole corpus first:

- prefix: a block that holds enough of a notice's words holds one of its rarest few,
  so only blocks around such words are looked at;
- length: a block needs at least as many distinct words as must agree;
- position: where that word stands in the order of the notice and of the block
  bounds how many words can still agree.

What passes is compared in full.  The notices are few, so their side of the join is a
constant in each expression: a text is read and judged in place, without a shuffle.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import whole_text

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_words(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(whole_text(text), upper, upper.lower()), NOT_WORD), "")


def notice_words(text: str) -> list[str]:
    """The same words, of a notice's text."""
    return [w for w in re.split(NOT_WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text)) if w]


def rarest_first(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """The vocabulary by how many of all texts (column ``words``) hold each word, rarest first."""
    # An inner explode would split each text twice, once to see whether there is anything to explode.
    known = F.array_intersect(strings(sorted(vocabulary)), F.col("words"))
    counts = texts.select(F.explode_outer(known).alias("word")).groupBy("word").count().collect()
    n = {r["word"]: r["count"] for r in counts}
    return sorted(vocabulary, key=lambda w: (n.get(w, 0), w))


def strings(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def phrase_table(phrases: dict[str, str], rank: dict[str, int]) -> Column:
    """Each phrase with its rarest word and where in the phrase that stands."""
    rows = []
    for phrase, label in sorted(phrases.items()):
        parts = notice_words(phrase)
        anchor = min(parts, key=rank.__getitem__)
        rows.append(F.struct(F.lit(anchor).alias("anchor"), F.lit(parts.index(anchor)).alias("offset"),
                             strings(parts).alias("words"), F.lit(label).alias("label")))
    return F.array(*rows)


def notice_table(notices: list[tuple[str, str]], rank: dict[str, int], containment: float) -> tuple[Column, set[str]]:
    """Each notice with its distinct words, rarest first, and the words of all prefixes."""
    rows, anchors = [], set()
    for label, text in notices:
        parts = notice_words(text)
        ordered = sorted(set(parts), key=rank.__getitem__)
        need = math.ceil(containment * len(ordered) - 1e-9)
        prefix = ordered[:len(ordered) - need + 1]
        anchors |= set(prefix)
        rows.append(F.struct(F.lit(label).alias("label"), strings(ordered).alias("words"), strings(prefix).alias("prefix"),
                             F.lit(need).alias("need"), F.lit(1 << (len(parts) - 1).bit_length()).alias("step")))
    return F.array(*rows), anchors


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]], phrases: dict[str, str], id_col: str = "doc_id",
                  text_col: str = "text", containment: float = 0.9) -> DataFrame:
    """Find the ``notices`` (label and text) and ``phrases`` (text to label) in every text; one row per row of ``docs``.

    A phrase is found where its words stand one after another.  A notice is found in a block
    that holds the share ``containment`` of its distinct words; short ones thus need them all.

    Returns the id, ``n_words``, ``phrases`` (an array of ``start``, the number of the phrase's first
    word from 0, and ``label``) and ``notices`` (an array of ``label``, ``start`` of the block and ``score``, the
    share of the notice's words in it).  Null and empty texts have no words.  Long texts are
    judged whole, and the work grows with their words.  ``notices`` and ``phrases`` must not be empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), scan_words(F.col(text_col)).alias("words"))
    vocabulary = {w for text in [*phrases, *(text for _, text in notices)] for w in notice_words(text)}
    order = rarest_first(texts, vocabulary)
    rank = {w: i for i, w in enumerate(order)}
    wanted, anchors = notice_table(notices, rank, containment)
    sought = phrase_table(phrases, rank)
    anchors |= {min(notice_words(phrase), key=rank.__getitem__) for phrase in phrases}
    words = F.col("words")

    def phrases_at(place: Column) -> Column:
        first = lambda p: place["at"] - p["offset"]
        fits = lambda p: (p["anchor"] == place["word"]) & (first(p) >= 0) & (
            F.slice(words, F.greatest(first(p), F.lit(0)) + 1, F.size(p["words"])) == p["words"])
        return F.transform(F.filter(sought, fits), lambda p: F.struct(
            first(p).cast("long").alias("start"), p["label"].alias("label")))

    def blocks_at(place: Column) -> Column:
        # Each word lies in two blocks, but for the first ones of a text.
        near = F.filter(wanted, lambda t: F.array_contains(t["prefix"], place["word"]))
        number = lambda t: F.floor(place["at"] / t["step"])
        return F.flatten(F.transform(near, lambda t: F.transform(
            F.sequence(F.greatest(number(t) - 1, F.lit(0)), number(t)),
            lambda b: F.struct(t.alias("notice"), (b * t["step"]).cast("int").alias("start"), place["word"].alias("word")))))

    def compared(block: Column) -> Column:
        notice = block["notice"]
        # The block's words that any notice holds, in the common order.
        held = F.array_intersect(strings(order), F.slice(words, block["start"] + 1, 2 * notice["step"]))
        i, j = F.array_position(notice["words"], block["word"]), F.array_position(held, block["word"])
        possible = F.least(i, j) + F.least(F.size(notice["words"]) - i, F.size(held) - j)
        agree = F.when((F.size(held) >= notice["need"]) & (possible >= notice["need"]),
                       F.size(F.array_intersect(notice["words"], held)))
        return F.struct(notice["label"].alias("label"), block["start"].cast("long").alias("start"),
                        F.when(agree >= notice["need"], agree / F.size(notice["words"])).alias("score"))

    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*anchors), F.struct(w.alias("word"), i.alias("at")))),
                      lambda p: p.isNotNull())
    found = texts.select("id", "words", F.size("words").cast("long").alias("n_words"), places.alias("places"))
    found = found.withColumn("blocks", F.array_distinct(F.flatten(F.transform("places", blocks_at))))
    return found.select(
        F.col("id").alias(id_col), "n_words", F.flatten(F.transform("places", phrases_at)).alias("phrases"),
        F.array_distinct(F.filter(F.transform("blocks", compared), lambda b: b["score"].isNotNull())).alias("notices"))
