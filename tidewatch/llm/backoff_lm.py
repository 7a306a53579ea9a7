"""Scoring text with a backoff language model that grows with its corpus.

The model is an automaton.  Each word seen in training is a state, an arc leads
from a word to each word that followed it, and a failure arc leads to the root,
where every word has an arc.  A text is read once from left to right: its state
takes the next word's arc if there is one, else it pays the failure weight and
takes the root's arc.

The counts are those of the whole corpus and fit no single task.  So texts are
handled in blocks, and a block needs only the arcs of words and pairs that it
holds:

1. Blocks of texts become word numbers, written once (:func:`make_blocks`).
2. Each block sends the hashes of its words and pairs, with their training
   counts, to hash buckets; a bucket adds them up and answers each block.
3. Each block builds its part of the automaton and reads its texts.

Data between tasks are packed arrays, one per block and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import whole_text
from tidewatch.sources.tables import materialise

END = 1  # hash of the end token, which is also the state before a text's first word
# Candidates for the failure weight's power: the share of a word's successors that were new falls with its count.
POWERS = (0.04, 0.1, 0.2, 0.4)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first: small numbers then compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(data: bytes | pa.Buffer, dtype: type) -> np.ndarray:
    """Inverse of :func:`pack`."""
    planes = np.frombuffer(data, dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted word hashes, each token's place among them, tokens per text); every text ends with an end token."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = split.flatten().dictionary_encode()
    names = coded.dictionary
    hashes = np.array([xxhash.xxh3_64_intdigest(w.as_buffer()) | 1 if len(w.as_buffer()) else 0 for w in names],
                      dtype=np.uint64)
    codes = coded.indices.to_numpy()
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    # Leading and trailing white space gives empty words; one end token per text takes their place.
    real = hashes[codes] != 0
    before = np.concatenate(([0], np.cumsum(real)))
    ends = before[offsets[1:]]
    words, place = np.unique(np.concatenate((hashes, np.array([END], np.uint64))), return_inverse=True)
    tokens = np.insert(place[:-1][codes[real]], ends, place[-1])
    return words, tokens.astype(np.int32), np.diff(np.concatenate(([0], ends))) + 1


def make_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Blocks of about ``block_bytes`` of text from ``docs`` (id, text, learn)."""

    def block_of(batches: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        words, tokens, lengths = tokenize(table["text"].combine_chunks())
        one = lambda a: pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a)
        whole = lambda name: table[name].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + number]), one(whole("id")), one(whole("learn")),
             one(pa.array(lengths, pa.int32())), pa.array([pack(tokens)]), pa.array([words.tobytes()]),
             pa.array([len(tokens)])],
            names=["block", "ids", "learn", "lengths", "tokens", "words", "n_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                held.append(batch.slice(at, 500))
                size += int(pc.sum(pc.binary_length(held[-1].column("text"))).as_py())
                if size >= block_bytes:
                    yield block_of(held, number)
                    held, size, number = [], 0, number + 1
                    pa.default_memory_pool().release_unused()
        if held:
            yield block_of(held, number)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"block long, ids array<{kind}>, learn array<boolean>, lengths array<int>, "
                                "tokens binary, words binary, n_tokens long")


class Block:
    """A block's words and word pairs, with the keys under which the corpus counts them."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], dtype=np.uint64)
        self.tokens = unpack(row["tokens"], np.int32).astype(np.int64)
        self.lengths = np.asarray(row["lengths"], dtype=np.int64)
        learn = np.repeat(np.asarray(row["learn"], dtype=bool), self.lengths)
        n = len(self.words)
        self.end = int(np.searchsorted(self.words, np.uint64(END)))
        before = np.concatenate(([self.end], self.tokens[:-1]))  # a text's first word follows the last one's end
        ordered = np.sort(((before * n + self.tokens) << 1) | learn)
        firsts = np.nonzero(np.concatenate(([True], np.diff(ordered >> 1) != 0)))[0]
        self.pairs = ordered[firsts] >> 1
        learned = np.add.reduceat(ordered & 1, firsts)
        self.counts = np.concatenate((np.bincount(self.tokens[learn], minlength=n), learned)).astype(np.int64)
        a, b = self.words[self.pairs // n], self.words[self.pairs % n]
        mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + (a >> np.uint64(29)))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        # The lowest bit tells words (1) from pairs (0).
        self.keys = np.concatenate((self.words, mixed & ~np.uint64(1)))
        self.order = np.argsort(self.keys)


def send_counts(buckets: int):
    """Split each block's keys and training counts over hash buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                keys, counts = block.keys[block.order], block.counts[block.order]
                cuts = np.searchsorted(keys, bucket_bounds(buckets))
                pieces = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(keys)])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _, _ in pieces], pa.int32()), pa.array([row["block"]] * len(pieces)),
                     pa.array([keys[a:b].tobytes() for _, a, b in pieces]),
                     pa.array([pack(counts[a:b].astype(np.int32)) for _, a, b in pieces])],
                    names=["bucket", "block", "keys", "counts"])

    return run


def bucket_bounds(buckets: int) -> np.ndarray:
    """The smallest key of each bucket."""
    return np.array([(i << 64) // buckets for i in range(buckets)], dtype=np.uint64)


def add_counts(pieces: pa.Table) -> pa.Table:
    """Add up one bucket's counts over all blocks; answers each block in the order it asked."""
    pieces = pieces.combine_chunks()
    keys = [np.frombuffer(k.as_buffer(), dtype=np.uint64) for k in pieces["keys"]]
    counts = np.concatenate([unpack(c.as_buffer(), np.int32) for c in pieces["counts"]])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, weights=counts).astype(np.int64)
    words = total[(known & np.uint64(1)) == 1]
    ends = np.cumsum([len(k) for k in keys])
    answers = [pack(total[place[b - len(k):b]]) for k, b in zip(keys, ends)]
    first = [1] + [0] * (len(keys) - 1)
    return pa.table({
        "block": pieces["block"], "bucket": pieces["bucket"], "counts": pa.array(answers, pa.binary()),
        "n_words": pa.array([int((words > 0).sum()) * x for x in first], pa.int64()),
        "n_tokens": pa.array([int(words.sum()) * x for x in first], pa.int64())})


class Automaton:
    """The states and arcs that one block needs, with log10 weights for each of :data:`POWERS`."""

    def __init__(self, block: Block, counts: np.ndarray, n_tokens: int, n_words: int):
        n = len(block.words)
        found = np.empty(len(counts), dtype=np.int64)
        found[block.order] = counts
        self.n, self.count, pair_count = n, found[:n], found[n:]
        norm = n_tokens + 0.5 * (n_words + 1)
        self.root = np.log10((self.count + 0.5) / norm)
        self.failure = np.log10(self._new_share(self.count))
        known = pair_count > 0
        self.arcs, seen = block.pairs[known], pair_count[known]
        context, word = self.count[self.arcs // n], self.count[self.arcs % n]
        self.weights = self._arc_weights(seen, context, (word + 0.5) / norm)
        # How well each power predicts training text, every token being left out of its own counts.
        own = block.counts[n:][known]
        self.fit = own.astype(np.float64) @ self._arc_weights(seen - 1, context - 1, (word - 0.5) / norm)

    @staticmethod
    def _new_share(count: np.ndarray) -> np.ndarray:
        return (1.0 + count).astype(np.float32)[:, None] ** -np.array(POWERS, dtype=np.float32)

    def _arc_weights(self, pair: np.ndarray, context: np.ndarray, root: np.ndarray) -> np.ndarray:
        new = self._new_share(context)
        seen = (pair / np.maximum(context, 1)).astype(np.float32)[:, None]
        return np.log10((1 - new) * seen + new * root.astype(np.float32)[:, None])

    def read(self, tokens: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
        """Log10 probability of each text: one pass from left to right over all texts side by side."""
        order = np.argsort(-lengths, kind="stable")
        at, falling = (np.cumsum(lengths) - lengths)[order], -lengths[order]
        state = np.full(len(lengths), start, dtype=np.int64)
        score = np.zeros((len(lengths), len(POWERS)))
        last = max(len(self.arcs) - 1, 0)
        for t in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(falling, -t, side="left"))  # texts longer than t
            word = tokens[at[:n] + t]
            wanted = state[:n] * self.n + word
            arc = np.minimum(np.searchsorted(self.arcs, wanted), last)
            gained = self.failure[state[:n]] + self.root[word][:, None]
            if len(self.arcs):
                there = self.arcs[arc] == wanted
                gained[there] = self.weights[arc[there]]
            score[:n] += gained
            state[:n] = word
        out = np.empty_like(score)
        out[order] = score
        return out


def score_block(n_tokens: int, n_words: int):
    """Build a block's automaton from the counts it asked for, and score its texts."""

    def run(_key: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = Block(row)
        answers = answers.sort_by("bucket")
        counts = np.concatenate([unpack(c.as_buffer(), np.int64) for c in answers["counts"]])
        automaton = Automaton(block, counts, n_tokens, n_words)
        starts = np.cumsum(block.lengths) - block.lengths
        scores = automaton.read(block.tokens, block.lengths, block.end)
        fit = [automaton.fit.tolist()] + [None] * (len(scores) - 1)
        return pa.table({
            "id": blocks["ids"].combine_chunks().flatten(), "learn": blocks["learn"].combine_chunks().flatten(),
            "n_tokens": pa.array(block.lengths),
            "n_known": pa.array(np.add.reduceat((automaton.count > 0)[block.tokens].astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(automaton.root[block.tokens], starts)),
            "scores": pa.array(list(scores), pa.list_(pa.float64())),
            "fit": pa.array(fit, pa.list_(pa.float64()))})

    return run


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    block_bytes: int = 2 << 20, bucket_keys: int = 1_000_000) -> DataFrame:
    """Learn from the documents that are not held out and score all of them; one row per row of ``docs``.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (single words
    only) and ``score``, the model's log10 probability of the text.  A null text
    counts as empty and holds just its end.  Without training text every token
    is unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"),
                       (~F.coalesce(held_out, F.lit(False))).alias("learn"))
    blocks = materialise(make_blocks(rows, block_bytes), "lm-blocks")
    buckets = max(1, -(-(blocks.agg(F.sum("n_tokens")).first()[0] or 0) // bucket_keys))
    answers = materialise(
        blocks.mapInArrow(send_counts(buckets), "bucket int, block long, keys binary, counts binary")
        .groupBy("bucket").applyInArrow(add_counts, "block long, bucket int, counts binary, n_words long, n_tokens long"),
        "lm-counts")
    n_words, n_tokens = (x or 0 for x in answers.agg(F.sum("n_words"), F.sum("n_tokens")).first())
    kind = rows.schema["id"].dataType.simpleString()
    scored = materialise(
        blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            score_block(n_tokens, n_words), f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, "
                                            "scores array<double>, fit array<double>"), "lm-scores")
    fit = scored.filter("fit is not null").agg(*[F.sum(F.get("fit", F.lit(i))) for i in range(len(POWERS))]).first()
    best = int(np.argmax([x if x is not None else 0.0 for x in fit]))
    return scored.select(F.col("id").alias(id_col), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score",
                         F.get("scores", F.lit(best)).alias("score"))
