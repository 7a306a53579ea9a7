"""Byte-level BPE token ids of whole texts, by halves.

A long text is split in the middle until a piece is short, the pieces are
encoded on their own, and neighbours are joined up the tree.  A cut may fall
inside a word, so a join encodes a window around it again.  The window grows on
both sides until it reaches a place where a character other than white space
meets a space or a line feed, or a letter meets a mark such as a comma.  No match
of the split pattern spans such a place, whatever surrounds it, so the tokens
outside the window are final.  Decoding halves the ids in the same way and
concatenates the bytes.

The pattern takes a run of white space as one match, less its last character if a
word follows.  Searching a very long run exceeds the limits of the pattern's
engine, so such runs are found beforehand and encoded as the one match they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import whole_text

# The split pattern that the published rank files were made for.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Unicode's white space, which is what the split pattern means by \s.
LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
# Marks that end a word in many scripts; none is a letter, a digit or white space.
MARKS = ",.;:!?)\u3001\u3002\uff0c"


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's contents; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class TreeEncoder:
    """Encodes and decodes by halves; pieces of at most ``leaf`` characters (or ids) are done at once."""

    def __init__(self, ranks: bytes, leaf: int = 256):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = self._encoding(SPLIT_PATTERN)
        self._leaf = max(1, leaf)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={}, mergeable_ranks=self._ranks)

    @cached_property
    def _spaces(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def _piece(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACES.finditer(text) if len(text) >= 1000 else ():
            end = run.end() - (run.end() < len(text))
            parts += [self._bpe.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      self._spaces.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        last = self._bpe.encode_to_numpy(text[at:], disallowed_special=())
        return np.concatenate((*parts, last)) if parts else last

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self._leaf:
            return self._piece(text[start:end])
        cut = (start + end) // 2
        return self._join(text, start, cut, end, self._encode(text, start, cut), self._encode(text, cut, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def settled(at: int) -> bool:
            here, last = text[at], text[at - 1]
            return (here in " \n" and not last.isspace()) or (here in MARKS and last.isalpha())

        low, high = cut, cut
        while low > start and not settled(low):
            low -= 1
        while high < end and not settled(high):
            high += 1
        if low == high:
            return np.concatenate((left, right))
        before, after = len(self._piece(text[low:cut])), len(self._piece(text[cut:high]))
        return np.concatenate((left[:len(left) - before], self._piece(text[low:high]), right[after:]))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids.tolist())
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                     leaf: int = 256, with_tokens: bool = True) -> DataFrame:
    """Encode every text and decode the ids again; one row per row of ``docs``.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded bytes) and, if
    asked for, ``tokens``.  Null and empty texts have no tokens.  Strings that
    name special tokens are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks, leaf)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text.as_py()) for text in part.column("text")]
                columns = [
                    part.column("id"), pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids])]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_tokens:
                    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                    values = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    texts = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", tokens array<int>" * with_tokens
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
