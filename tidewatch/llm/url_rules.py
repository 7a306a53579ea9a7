"""Allow and block URLs by many wildcard rules at once.

All rules are packed into one automaton, one bit per position in a rule.  Reading
a byte shifts every bit to the next position, keeps those whose rule accepts the
byte there, and holds bits that stand at a ``*``.  The bits fill as many 64-bit
words as they need, and a batch of URLs is read side by side, so the work per byte
does not depend on how many rules match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANY_RUN, ANY_BYTE = -1, -2
BORDER = 255  # stands between host and path; no UTF-8 text has this byte


def url_rule(rule: str, whole: bool = False) -> list[int]:
    """``host/path`` as a pattern: it fits the host and its subdomains, and paths that start like its own.

    With ``whole`` it fits only paths that also end like its own.

    ``*`` stands for any run of bytes and ``?`` for any one byte.
    """
    host, slash, path = rule.partition("/")
    wild = {ord("*"): ANY_RUN, ord("?"): ANY_BYTE}
    start = [ANY_RUN, ord("."), *(wild.get(b, b) for b in host.lower().encode())]
    return [*start, BORDER, *(wild.get(b, b) for b in (slash + path).encode()), *([] if whole else [ANY_RUN])]


class WildcardAutomaton:
    """Patterns as bits of one multiword state."""

    def __init__(self, patterns: list[list[int]]):
        size = sum(1 + sum(x != ANY_RUN for x in p) for p in patterns)
        accepts, holds, first = np.zeros((256, size), bool), np.zeros(size, bool), np.zeros(size, bool)
        at, ends = 0, []
        for pattern in patterns:
            first[at] = True
            for x in pattern:
                if x == ANY_RUN:
                    holds[at] = True
                    continue
                at += 1
                accepts[slice(None) if x == ANY_BYTE else x, at] = True
            ends.append(at)
            at += 1
        self.accepts, self.holds, self.first = self._pack(accepts), self._pack(holds), self._pack(first)
        self.ends = np.array(ends, dtype=np.int64)

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        padded = np.concatenate((bits, np.zeros((*bits.shape[:-1], -bits.shape[-1] % 64), bool)), axis=-1)
        return np.packbits(padded, axis=-1, bitorder="little").view("<u8")

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per pattern: whether the whole text fits the pattern."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        data, falling = np.frombuffer(b"".join(texts), dtype=np.uint8), -lengths[order]
        state = np.tile(self.first, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        for t in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(falling, -t, side="left"))  # texts longer than t
            now = state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:n] = (moved & self.accepts[data[starts[:n] + t]]) | (now & self.holds)
        out = np.empty((len(texts), len(self.ends)), dtype=bool)
        out[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & one
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty for null or text without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(None)
    rest = F.coalesce(F.substring(url, F.char_length(after) + 4, F.char_length(url)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.char_length(host) + 1, F.char_length(rest)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def judge_urls(pages: DataFrame, rules: dict[str, str], patterns: dict[str, str] | None = None,
               default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it; one row per row of ``pages``.

    ``rules`` and ``patterns`` map ``host/path`` texts (see :func:`url_rule`) to
    verdicts.  A rule fits paths that start like its own, a pattern only whole paths.
    Where no rule fits, the longest fitting pattern decides, else ``default``, and
    ``rule`` is null.  Null URLs have an empty host and path, and repeated rows are
    judged alike.  Long URLs are read to their end.
    """
    longest = lambda named: sorted(named.items(), key=lambda x: (-len(x[0]), x[0]))
    ranked = longest(rules) + longest(patterns or {})
    names = [name for name, _ in longest(rules)] + [None] * (len(ranked) - len(rules) + 1)
    verdicts = [verdict for _, verdict in ranked] + [default]
    automaton = WildcardAutomaton([url_rule(text, whole=i >= len(rules)) for i, (text, _) in enumerate(ranked)])

    @F.arrow_udf("rule string, verdict string")
    def judge(host: pa.Array, path: pa.Array) -> pa.Array:
        texts = [b"." + h.encode() + bytes([BORDER]) + p.encode() for h, p in zip(host.to_pylist(), path.to_pylist())]
        fits = np.concatenate((automaton.matches(texts), np.ones((len(texts), 1), bool)), axis=1)
        best = pa.array(fits.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()).take(best), pa.array(verdicts, pa.string()).take(best)], ["rule", "verdict"])

    host, path = host_and_path(F.col(url_col).cast("string"))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("judged", judge("host", "path"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "judged.rule", "judged.verdict")
