"""Grouping spelling variants: words that are one letter apart, under the commonest of them.

Words are arranged in a trie.  Its first level is the length, each further level
is how often the letters of one group occur in the word.  Two words that differ by
one letter differ by at most one surplus and one missing letter, so a search
goes down the trie with a budget of one each and leaves a branch that costs more.
The few words in the leaves that it reaches are compared letter by letter.

The trie is spread over the cluster.  Branches with many words are split further,
level by level, until each fits a task; the same search tells which branches a
word has to look into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import whole_text
from tidewatch.sources.tables import materialise

RUN = r"[A-Za-zÀ-ÿ]+"
# Letter groups by how common they are, so that the first levels tell most words apart.  Letters share a group
# if the last five bits of their code points are equal, as those of "a", "A" and "á" are.
LEVELS = "eantisrohdluczmgbfpvkywxjq"
# After the counts of whole words come those of their first letters, which tell words with the same letters apart.
HEADS = (8, 4)
LEAF = 8


def letter_counts(words: list[str]) -> np.ndarray:
    """A row per word: its length, its letters of each group, and the same for its first letters."""
    groups = np.full(32, len(LEVELS), dtype=np.int64)
    groups[[ord(c) & 31 for c in LEVELS]] = np.arange(len(LEVELS))
    width = len(LEVELS) + 1
    parts = [np.array([[len(w)] for w in words], dtype=np.int64).reshape(-1, 1)]
    for texts in (words, *([w[:head] for w in words] for head in HEADS)):
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32) & 31
        at = np.repeat(np.arange(len(texts)), [len(t) for t in texts]) * width + groups[letters]
        parts.append(np.bincount(at, minlength=len(texts) * width).reshape(-1, width))
    return np.concatenate(parts, axis=1).astype(np.int32)


def search(trie: np.ndarray, queries: np.ndarray, depths: np.ndarray | None = None,
           leaf: int = LEAF) -> Iterator[tuple[int, int, np.ndarray]]:
    """(start, end, queries) for each leaf of the trie and the queries whose budget reaches it.

    ``trie`` and ``queries`` hold rows of :func:`letter_counts`, those of the trie in
    order.  ``depths`` says how many levels of each row count (all unless given).
    All queries go down together, one branch after another.
    """
    one = np.ones(len(queries), dtype=np.int32)
    branches = [(0, len(trie), 0, np.arange(len(queries)), one, one)]
    while branches:
        start, end, level, who, surplus, missing = branches.pop()
        if level and (end - start <= leaf or level == (trie.shape[1] if depths is None else depths[start])):
            yield start, end, who
            continue
        counts, own = trie[start:end, level], queries[who, level]
        cuts = [0, *(np.flatnonzero(counts[1:] != counts[:-1]) + 1).tolist(), end - start]
        if level % (len(LEVELS) + 1) == 1 and level > 1:  # the first letters have a budget of their own
            surplus = missing = one[:len(who)]
        for a, b in zip(cuts, cuts[1:]):
            more = own - counts[a]
            if level:
                left, right = surplus - np.maximum(more, 0), missing + np.minimum(more, 0)
            else:  # a word that is longer by one letter misses none, a shorter one has none to spare
                left, right = 1 + np.minimum(more, 0), 1 - np.maximum(more, 0)
            on = np.flatnonzero((left >= 0) & (right >= 0))
            if len(on):
                branches.append((start + a, start + b, level + 1, who[on], left[on], right[on]))


def one_letter_apart(a: np.ndarray, b: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one; ``a`` has ``more`` letters (-1, 0 or 1) than ``b``.

    Rows end with at least one zero.
    """
    same = a == b
    out = (~same).sum(axis=1) == 1
    for sign, longer, shorter in ((1, a, b), (-1, b, a)):
        rows = np.flatnonzero(more == sign)
        # Equal up to some place, and from there on after one letter of the longer word is left out.
        before = np.logical_and.accumulate(same[rows], axis=1).sum(axis=1)
        moved = longer[rows, 1:] == shorter[rows, :-1]
        after = np.logical_and.accumulate(moved[:, ::-1], axis=1).sum(axis=1)
        out[rows] = before + after >= moved.shape[1]
    return out


def nearest(words: list[str], n: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how many words of the branch are near, and the place of the commonest (-1 if none).

    ``inside`` marks the branch's own words; the others only look into it.
    """
    counts = letter_counts(words)
    own = np.flatnonzero(inside)
    own = own[np.lexsort(counts[own].T[::-1])]
    trie = counts[own]
    letters = np.array(words, dtype=f"U{counts[:, 0].max(initial=0) + 1}").view(np.uint32).reshape(len(words), -1)
    # Commonest first, then in the order of code points.
    order = np.lexsort((np.array(words, dtype=object), -n))
    rank = np.empty(len(words), dtype=np.int64)
    rank[order] = np.arange(len(words))
    n_near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words))
    for start, end, who in search(trie, counts):
        a, b = np.repeat(who, end - start), np.tile(own[start:end], len(who))
        more = counts[a, 0] - counts[b, 0]
        near = one_letter_apart(letters[a], letters[b], more)
        a, b = a[near], b[near]
        np.add.at(n_near, a, 1)
        np.minimum.at(best, a, rank[b])
    return n_near, np.append(order, -1)[best]


def search_branch(rows: pa.Table) -> pa.Table:
    """One row for each word that has near words in this branch."""
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    n_near, best = nearest(words, n, rows.column("inside").to_numpy())
    found = np.flatnonzero(n_near)
    near = pa.array(best[found])
    return pa.table({"word": rows.column("word").take(pa.array(found)), "n_near": n_near[found],
                     "near": rows.column("word").take(near), "near_n": rows.column("n").take(near)})


def find_branches(words: DataFrame, most_letters: int) -> tuple[np.ndarray, np.ndarray]:
    """The trie's branches as sorted rows of counts and the levels that each of them fixes.

    A branch of several words that have over ``most_letters`` letters together is split by its
    next level.  Only branches come to the driver; their number is that of all letters over
    ``most_letters``, times the few counts that a level has.
    """
    width = 1 + (len(LEVELS) + 1) * (1 + len(HEADS))
    found, rest = [], words
    for depth in range(1, width + 1):
        node = F.slice("levels", 1, depth)
        sizes = rest.groupBy(node.alias("node")).agg(
            ((F.sum(F.char_length("word")) > most_letters) & (F.count(F.lit(1)) > 1)).alias("large")).collect()
        large = [(r["node"],) for r in sizes if r["large"] and depth < width]
        found += [r["node"] for r in sizes if not r["large"] or depth == width]
        if not large:
            break
        split = words.sparkSession.createDataFrame(large, "node array<int>")
        rest = words.join(F.broadcast(split), node == F.col("node"), "left_semi")
    found.sort()
    trie = np.zeros((len(found), width), dtype=np.int32)
    for row, node in zip(trie, found):
        row[:len(node)] = node
    return trie, np.array([len(node) for node in found])


def near_words(words: DataFrame, most_letters: int = 200_000) -> DataFrame:
    """``n_near``, ``near`` (the commonest near word) and ``near_n`` for each ``word`` that has one.

    ``words`` holds distinct words and their counts ``n``.  Near are words that differ by exactly one
    inserted, deleted or replaced letter.
    """

    @F.arrow_udf("array<int>")
    def levels(word: pa.Array) -> pa.Array:
        counts = letter_counts(word.to_pylist())
        return pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), counts.shape[1]).cast(pa.list_(pa.int32()))

    words = materialise(words.select("word", F.col("n").cast("long").alias("n"), levels("word").alias("levels")), "words")
    trie, depths = find_branches(words, most_letters)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("levels").flatten().to_numpy().reshape(-1, trie.shape[1])
            for at, _, who in search(trie, counts, depths, leaf=0) if len(trie) else ():
                inside = (counts[who, :depths[at]] == trie[at, :depths[at]]).all(axis=1)
                rows = pa.array(who)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(who), at)), batch.column("word").take(rows), batch.column("n").take(rows),
                     pa.array(inside)], names=["branch", "word", "n", "inside"])

    sent = words.mapInArrow(send, "branch long, word string, n long, inside boolean")
    found = sent.groupBy("branch").applyInArrow(search_branch, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, ``root``; each pass doubles the steps taken."""
    steps = materialise(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialise(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters in every text, with A-Z in lower case, as rows of ``id`` and ``word``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(whole_text(F.col(text_col)), upper, upper.lower())
    return docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text, F.lit(RUN), 0)).alias("word"))


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the spellings of words by what is probably their right form.

    ``words`` has a row per occurrence, with the word in column ``word``; other columns are
    ignored, and so are null, short and rare words.  A word's ``form`` is its commonest near
    word (ties: the first in the order of code points), if that is at least ``ratio`` times as
    common; following forms leads to its ``root``.

    Returns one row per word: ``word``, ``form`` (or null), ``root`` (the word itself without a
    form), its count ``n``, ``n_near`` and ``form_n``.  Repeated rows are occurrences like any
    other, and without words there are no rows.  Words of any length are compared in full.
    """
    counted = materialise(words.filter(F.char_length("word") >= min_letters).groupBy("word")
                          .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count), "word-counts")
    near = counted.join(near_words(counted), "word", "left")
    good = F.col("near_n") >= ratio * F.col("n")
    near = materialise(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                   F.when(good, F.col("near")).alias("form"),
                                   F.when(good, F.col("near_n")).alias("form_n")), "near-words")
    roots = last_forms(near.filter("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
