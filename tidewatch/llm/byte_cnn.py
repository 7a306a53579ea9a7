"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length.  The
largest response of each filter feeds a softmax over the languages.  The network
is trained in NumPy on a bounded sample of labelled text and sent to the tasks,
which score every window of every text.

For scoring, the weights of byte pairs are added up beforehand, so a window needs
two table look-ups per byte instead of one for each byte of each filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import whole_text
from tidewatch.sources.tables import broadcast_if_small, materialise

WINDOW = 256
WIDTHS = (2, 3, 4)
FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
UNKNOWN = "und"


class ByteCnn:
    """Byte filters of several widths, max pooling over the window, and a softmax layer."""

    def __init__(self, classes: list[str], filters: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.classes, self.filters = classes, filters
        self.weights = [rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32) for width in WIDTHS]
        self.weights.append(np.zeros(len(WIDTHS) * filters, np.float32))
        self.weights.append(rng.normal(0, 0.1, (len(WIDTHS) * filters, len(classes))).astype(np.float32))
        self.weights.append(np.zeros(len(classes), np.float32))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.weights[-3], 0) @ self.weights[-2] + self.weights[-1]
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01,
            seed: int = 0) -> None:
        """Adam on the cross-entropy; through the pooling only each filter's strongest place learns."""
        rng, f = np.random.default_rng(seed), self.filters
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step, places = 0, windows.shape[1] - max(WIDTHS) + 1
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                x, n = windows[rows], len(rows)
                best, pooled = [], []
                for width, w in zip(WIDTHS, self.weights):
                    response = sum(w[j][x[:, j:j + places]] for j in range(width))
                    best.append(response.argmax(axis=1))
                    pooled.append(response.max(axis=1))
                features = np.concatenate(pooled, axis=1)
                error = self._softmax(features)
                error[np.arange(n), labels[rows]] -= 1
                error /= n
                hidden = np.maximum(features + self.weights[-3], 0)
                back = (error @ self.weights[-2].T) * (hidden > 0)
                grads = []
                for k, width in enumerate(WIDTHS):
                    g = np.zeros_like(self.weights[k])
                    for j in range(width):
                        seen = x[np.arange(n)[:, None], best[k] + j]
                        np.add.at(g[j], (seen, np.arange(f)[None, :]), back[:, k * f:(k + 1) * f])
                    grads.append(g)
                grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
                step += 1
                for w, g, (m, v) in zip(self.weights, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Summed weights of the first two bytes of all filters, and of the next two of the wider ones."""
        two, three, four = self.weights[:3]
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(1 << 16, -1)
        head = np.concatenate([pair(w[0], w[1]) for w in (two, three, four)], axis=1)
        return head, np.concatenate([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])], axis=1)

    def probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Class probabilities of each window, a few windows at a time to stay in the processor's cache."""
        head, tail = tables
        places, out = windows.shape[1] - max(WIDTHS) + 1, []
        for at in range(0, len(windows), 32):
            x = windows[at:at + 32].astype(np.intp)
            pairs = (x[:, :-1] << 8) | x[:, 1:]
            response = head.take(pairs[:, :places], axis=0)
            response[:, :, self.filters:] += tail.take(pairs[:, 2:2 + places], axis=0)
            while (n := response.shape[1]) > 1:  # the largest of all places, by folding one half onto the other
                response = np.maximum(response[:, :(n + 1) // 2], response[:, n // 2:])
            out.append(response[:, 0])
        return self._softmax(np.concatenate(out)) if out else np.empty((0, len(self.classes)))


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of :data:`WINDOW` bytes, the last of each padded with zeros, and rows per text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    data = b"".join(t.translate(FOLD).ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW), counts


def labelled_sample(docs: DataFrame, text_col: str, label_col: str, id_col: str, per_class: int) -> list:
    """About ``per_class`` (label, passage) rows for each label, chosen by a hash of the id.

    A passage starts at a hashed place in its text, so openings do not dominate.
    """
    text, label = F.col("text"), F.col("label")
    rows = docs.select(F.col(label_col).cast("string").alias("label"), whole_text(F.col(text_col)).alias("text"),
                       F.xxhash64(F.col(id_col)).alias("hash")).filter(label.isNotNull() & (text != ""))
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.char_length(text) - WINDOW, F.lit(1))) + 1
    # Passages are cut before the join, so that whole texts are never shuffled.
    passages = rows.select("label", "hash", F.substring(text, start.cast("int"), F.lit(2 * WINDOW)).alias("text"))
    share = materialise(rows.groupBy("label").agg((F.lit(float(per_class)) / F.count(F.lit(1))).alias("share")), "shares")
    # A row per language goes to the passages, so the commonest language does not gather in one task.
    chosen = passages.join(broadcast_if_small(share), "label").filter(F.pmod("hash", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    return chosen.select("label", "text").collect()


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                         per_class: int = 600, filters: int = 8, seed: int = 0) -> ByteCnn | None:
    """Fit a network on about ``per_class`` passages of each labelled language; None without labelled text."""
    sample = sorted(labelled_sample(docs, text_col, label_col, id_col, per_class))
    if not sample:
        return None
    model = ByteCnn(sorted({r["label"] for r in sample}), filters, seed)
    windows, counts = cut_windows([r["text"].encode() for r in sample])
    labels = np.repeat([model.classes.index(r["label"]) for r in sample], counts)
    model.fit(windows, labels, seed=seed)
    return model


def identify_languages(docs: DataFrame, model: ByteCnn | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict each text's language from all of its windows; one row per row of ``docs``.

    ``score`` is the mean probability of the language over the text's bytes.
    Null texts and texts without a letter are ``und`` with score 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pair_tables() if model else None
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                column = part.column("text").to_pylist()
                known = [i for i, t in enumerate(column) if model and t and any(map(str.isalpha, t))]
                names, scores = [UNKNOWN] * len(column), np.zeros(len(column))
                if known:
                    texts = [column[i].encode() for i in known]
                    windows, counts = cut_windows(texts)
                    filled = np.full(len(windows), float(WINDOW))
                    ends = np.cumsum(counts)
                    sizes = np.array([len(t) for t in texts], dtype=float)
                    filled[ends - 1] = sizes - (counts - 1) * WINDOW
                    weighted = model.probabilities(windows, tables) * filled[:, None]
                    mean = np.add.reduceat(weighted, ends - counts, axis=0) / sizes[:, None]
                    for i, best, score in zip(known, mean.argmax(axis=1), mean.max(axis=1)):
                        names[i], scores[i] = model.classes[best], min(1.0, float(score))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["id", "lang_pred", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
