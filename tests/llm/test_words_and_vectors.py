"""License scans, spelling variants and whitening against brute force on small rows made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm.license_notices import NOTICES
from tidewatch.llm.license_scan import notice_words, scan_licenses
from tidewatch.llm.spelling_variants import spelling_variants, text_words
from tidewatch.llm.whitening import leading_eigenpairs, whiten, whole_vector

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved", "a a b": "repeated"}


def brute_scan(text: str | None) -> tuple[int, set, dict]:
    words = notice_words(text or "")
    phrases = {(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
               if words[i:i + len(notice_words(phrase))] == notice_words(phrase)}
    notices: dict[str, float] = {}
    for label, notice in NOTICES:
        parts = set(notice_words(notice))
        step = 1 << (len(notice_words(notice)) - 1).bit_length()
        for start in range(0, len(words), step):
            share = len(parts & set(words[start:start + 2 * step])) / len(parts)
            if share * len(parts) >= math.ceil(0.9 * len(parts) - 1e-9):
                notices[label] = max(share, notices.get(label, 0))
    return len(words), phrases, notices


def test_license_scan_equals_brute_force(spark, odd_docs, odd_rows):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choices("the of software license is under to mit free a b cc by this".split(), k=n))
    texts = [r[1] for r in odd_rows] + ["CC BY, cc-by a a a b", "all rights\nreserved. ALL RIGHTS RESERVED", "cc"]
    for _, notice in NOTICES:
        parts = notice.split()
        wrapped = "\n * ".join(" ".join(parts[i:i + 6]) for i in range(0, len(parts), 6))
        texts += [prose(rng.randrange(90)) + "\n" + wrapped + "\n" + prose(50), " ".join(parts[:len(parts) // 2])]
        texts.append(" ".join(p for i, p in enumerate(parts) if i != len(parts) // 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit(1))
    rows = {r["doc_id"]: r for r in scan_licenses(docs, NOTICES, PHRASES).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n, phrases, notices = brute_scan(text)
        best: dict[str, float] = {}
        for found in rows[i]["notices"]:
            best[found["label"]] = max(found["score"], best.get(found["label"], 0))
        assert (rows[i]["n_words"], {(p["start"], p["label"]) for p in rows[i]["phrases"]}) == (n, phrases)
        assert best == pytest.approx(notices), text
    assert {label for r in rows.values() for label in (x["label"] for x in r["notices"])} == {x for x, _ in NOTICES}


def test_license_scan_of_odd_tables(odd_docs, odd_rows, no_docs):
    assert scan_licenses(odd_docs, NOTICES, PHRASES).count() == len(odd_rows)
    assert scan_licenses(no_docs, NOTICES, PHRASES).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def brute_variants(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {w: [x for x in counts if x != w and one_letter_apart(w, x)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return out


@pytest.mark.parametrize("letters", ["acgt", "abcdeéÿ\U0001f600"])
def test_spelling_variants_equal_brute_force(spark, letters, monkeypatch):
    rng = random.Random(7)
    words = ["".join(rng.choices(letters, k=rng.randint(5, 8))) for _ in range(500)] + ["a" * 40_000, "a" * 40_001]
    counts = {w: min(int(3 * rng.paretovariate(0.7)), 200) for w in words} | {"short": 2, "abc": 9}
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0)] * 5
    table = spark.createDataFrame(rows, "word string, n int").repartition(3)
    from tidewatch.llm import spelling_variants as module

    # Branches of a few words, so that the trie is split over many tasks and levels.
    monkeypatch.setattr(module.near_words, "__defaults__", (300,))
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(table).collect()}
    assert found == brute_variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})


def test_words_of_odd_tables(odd_docs, odd_rows, no_docs):
    import re
    expected = Counter(w for r in odd_rows for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub(
        "[A-Z]", lambda m: m.group().lower(), r[1] or "")))
    assert {r["word"]: r["count"] for r in text_words(odd_docs).groupBy("word").count().collect()} == expected
    assert spelling_variants(text_words(no_docs)).collect() == []
    assert spelling_variants(text_words(odd_docs)).filter("root is null").count() == 0


def test_eigenpairs_of_equal_close_and_missing_eigenvalues():
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    wanted = np.array([9, 9, 9, 5, 5 - 1e-9, 4, 3, 2, 1, 1e-9, 0, 0])
    a = turn @ np.diag(wanted) @ turn.T
    values, vectors = leading_eigenpairs((a + a.T) / 2, 12)
    assert values == pytest.approx(wanted[:10], abs=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(10)).max() < 1e-14
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13
    assert leading_eigenpairs(np.zeros((3, 3)), 2)[0].size == 0


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_whitening_equals_a_full_decomposition(spark, size):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 6)) * np.array([5, 4, 3, 2, 1, 0.5]) * size
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(base)] + [(0, base[0].tolist(), "extra")] * 3
    odd = [(900, None, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (902, [math.nan] * 6, None), (903, [math.inf] * 6, None),
           (904, [1.0], None), (905, [], None), (906, [1e300] * 6, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string").repartition(4)
    out = whiten(table.withColumn("embedding", whole_vector(F.col("embedding"))), components=4).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(out) == 4 * n and set(out["n"]) == {n}
    for k in range(4):
        part = out[out["component"] == k + 1].set_index("vec_id")
        wanted = dict(zip([r[0] for r in rows], centred @ vectors[:, -1 - k] / math.sqrt(values[-1 - k])))
        sign = np.sign(part["whitened"][7] * wanted[7])
        assert [sign * w for w in part["whitened"]] == pytest.approx([wanted[i] for i in part.index], rel=1e-7, abs=1e-7)
        assert part["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
    sums = [sum(map(int, column)) for column in x.T]
    exact = {r[0]: sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for r, row in zip(rows, x)}
    assert all(int(d) == exact[i] for i, d in zip(out["vec_id"], out["deviation"]))
    assert out["identity_error"].max() < 1e-9


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, embedding array<long>")
    assert whiten(table).count() == 0
    assert whiten(table.limit(0)).count() == 0
