from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from tests.llm.test_dedup import low
from tidewatch.llm.backoff_lm import POWERS, score_documents
from tidewatch.llm.byte_bpe import TreeEncoder, encode_documents, read_ranks
from tidewatch.llm.byte_cnn import ByteCnn, identify_languages, train_language_model
from tidewatch.llm.columns import id_share
from tidewatch.llm.line_quality import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_measures_match_counting_by_hand(odd_docs, odd_rows):
    got = line_quality(odd_docs).collect()
    assert sorted((low(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in got) == sorted((low(i), *measures(t)) for i, t, *_ in odd_rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_boilerplate_counts_per_host_and_copies_of_a_page_count_once(spark):
    footer = "\n".join(f"Site menu entry number {i} of this host" for i in range(20))
    rows = [(i, prose(i, 10) + "\n" + footer, "a") for i in range(30)]  # enough text besides the footer
    rows += [(100 + i, footer + f"\nonly {i}", "a") for i in range(5)]  # nothing but the footer
    rows += [(200, footer, "b")]  # the same lines are not boilerplate on another host
    rows += [(300 + i, prose(77), "c") for i in range(40)]  # copies of one page
    got = {r.doc_id: r.kept for r in line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
           .collect()}
    assert {i for i, kept in got.items() if not kept} == {100, 101, 102, 103, 104}


def test_boilerplate_lines_are_taken_out_of_the_texts(spark):
    menu = ["Home and news of this host", "", "  All about  us"]
    own = [prose(i, 10) for i in range(30)]
    rows = [(i, "\n".join([menu[0], t, *menu[1:], ""]), "a") for i, t in enumerate(own)] + [(99, None, "a")]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, source string")
    got = sorted((r.doc_id, r.text) for r in line_quality(docs).collect())
    assert got == sorted([*((i, t + "\n\n") for i, t in enumerate(own)), (3, own[3] + "\n\n"), (99, "")])
    kept = corpus_pipeline.keep_good_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == got[:-1]


def test_boilerplate_is_found_where_it_is_the_longest_line_of_every_page(spark):
    notice = "This notice about cookies stands on every page and is longer than any line of its own text. " * 5
    rows = [(i, f"{notice}\nHome\nNews number {i}", "a") for i in range(40)] + [(100, prose(3), "a")]
    got = {r.doc_id: r for r in line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                             max_repeat_percent=100).collect()}
    assert [i for i, r in got.items() if r.kept] == [100]
    assert all(got[i].boilerplate_chars == len(notice.strip()) + len("Home") for i in range(40))


def test_tree_encoding_equals_encoding_at_once(odd_rows):
    whole, tree = TreeEncoder(read_ranks(), leaf=1 << 30), TreeEncoder(read_ranks(), leaf=7)
    for _, text, *_ in odd_rows:
        ids = tree.encode(text or "")
        assert ids.tolist() == whole._bpe.encode_ordinary(text or "")
        assert tree.decode(ids) == (text or "").encode()


def test_very_long_runs_are_encoded():
    tree = TreeEncoder(read_ranks())
    for text in ("a" + " " * 3000 + "b", "\t" * 2500, " " * 1500 + "b c" + "\n " * 900, ("\t" * 1200 + "a") * 5):
        assert tree.encode(text).tolist() == tree._bpe.encode_ordinary(text)
    text = "a" + " " * 1_000_000 + "b"  # too long for the split pattern as a whole
    assert tree.decode(tree.encode(text)) == text.encode()


def test_encoded_documents(odd_docs, odd_rows):
    bpe = TreeEncoder(read_ranks())._bpe
    expected = []
    for i, text, *_ in odd_rows:
        ids = bpe.encode_ordinary(text or "")
        expected.append((low(i), len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest(), ids))
    got = encode_documents(odd_docs, read_ranks(), leaf=50).collect()
    assert sorted((low(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256, r.tokens) for r in got) == sorted(expected)


def test_language_model_counts_and_single_word_score(odd_docs, odd_rows):
    split = [(i, [w.encode() for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))] + [None],
              zlib.crc32(b"" if i is None else str(i).encode()) % 5 == 1) for i, t, *_ in odd_rows]
    count = Counter(w for _, words, out in split if not out for w in words)
    n, v = sum(count.values()), len(count)
    base = lambda words: sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
    got = score_documents(odd_docs, id_share(F.col("doc_id"), 5) == 1, block_bytes=4000, bucket_keys=500).collect()
    key = lambda x: (x[0], x[1], x[2], x[3], round(x[5], 4))
    rows = sorted(((low(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got), key=key)
    expected = sorted(((low(i), out, len(words), sum(count[w] > 0 for w in words), n, base(words))
                       for i, words, out in split), key=key)
    assert [r[:5] for r in rows] == [r[:5] for r in expected]
    assert np.allclose([r[5] for r in rows], [r[5] for r in expected])


def test_language_model_follows_word_order_and_blocks_do_not_matter(spark):
    rows = [(i, "the cat sat on the mat and the dog lay on the rug " * 3) for i in range(40)]
    rows += [(100, "the cat sat on the mat"), (101, "mat the on sat cat the"), (102, "never seen before")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = F.col("doc_id") >= 100
    small = {r.doc_id: r for r in score_documents(docs, held_out, block_bytes=100, bucket_keys=5).collect()}
    large = {r.doc_id: r for r in score_documents(docs, held_out).collect()}
    assert large[100].score > large[100].base_score
    assert large[100].score > large[101].score
    assert all(math.isclose(small[i].score, large[i].score) for i in large)


def test_language_model_equals_a_walk_over_plain_counts(spark):
    rng = np.random.default_rng(3)
    words = ["red", "green", "blue", "grey", "pink"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 12), p=[0.5, 0.2, 0.1, 0.1, 0.1]))) for i in range(60)]
    rows += [(100, "red green new red"), (101, "")]
    texts = {i: ["end", *text.split(), "end"] for i, text in rows}
    learned = [t for i, t in texts.items() if i < 50]
    count = Counter(w for t in learned for w in t[1:])
    pairs = Counter(p for t in learned for p in pairwise(t))
    norm = sum(count.values()) + 0.5 * (len(count) + 1)

    def chance(a, b, power, own=0):
        """Chance of word b after a; ``own`` takes the token itself out of the counts."""
        new = (1 + count[a] - own) ** -power
        seen = (pairs[a, b] - own) / max(count[a] - own, 1)
        return (1 - new) * seen + new * (count[b] - own + 0.5) / norm

    best = max(POWERS, key=lambda p: sum(n * math.log10(chance(*ab, p, 1)) for ab, n in pairs.items()))
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 50,
                          block_bytes=300, bucket_keys=20).collect()
    assert len(got) == len(rows)
    for r in got:
        assert math.isclose(r.score, sum(math.log10(chance(a, b, best)) for a, b in pairwise(texts[r.doc_id])), rel_tol=1e-5)
    assert all(math.isclose(sum(chance(a, b, best) for b in [*count, "never seen"]), 1) for a in count)


def test_byte_network_equals_plain_convolutions_and_learns_downhill():
    rng = np.random.default_rng(1)
    windows, labels = rng.integers(0, 6, (5, 20)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    model = ByteCnn(["x", "y", "z"], filters=2, seed=4)
    model.weights = [w.astype(np.float64) for w in model.weights]

    def probabilities(weights):
        out = []
        for x in windows:
            pooled = [max(sum(w[j, x[at + j], k] for j in range(len(w))) for at in range(17))
                      for w in weights[:3] for k in range(2)]
            e = np.exp(np.maximum(np.array(pooled) + weights[3], 0) @ weights[4] + weights[5])
            out.append(e / e.sum())
        return np.array(out)

    assert np.allclose(model.probabilities(windows, model.pair_tables()), probabilities(model.weights))
    loss = lambda weights: -np.log(probabilities(weights)[np.arange(5), labels]).mean()
    before = [w.copy() for w in model.weights]
    model.fit(windows, labels, epochs=1, rate=0.01)
    checked = 0
    for k, w in enumerate(before):
        for at in np.ndindex(w[:, :6].shape if w.ndim == 3 else w.shape):
            value, sides = w[at], []
            for w[at] in (value + 1e-6, value - 1e-6):
                sides.append(loss(before))
            w[at] = value
            slope = (sides[0] - sides[1]) / 2e-6
            if abs(slope) > 1e-4:  # the optimiser's first step has the full rate wherever there is a slope
                assert math.isclose(model.weights[k][at] - value, -0.01 * np.sign(slope), rel_tol=0.01)
                checked += 1
    assert checked > 30


def test_languages_are_told_apart_on_held_out_text(spark):
    # Made-up languages with their own syllables.
    syllables = {"aa": ["tion", "the", "ing", "wh"], "bb": ["eau", "oi", "é", "que"], "cc": ["sch", "ung", "ß", "ein"]}
    rng = np.random.default_rng(0)
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], rng.integers(1, 4))) for _ in range(60))
    rows = [(i, text(lang := list(syllables)[i % 3]), lang) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id < 200"), per_class=100)
    got = identify_languages(docs.filter("doc_id >= 200").drop("lang"), model).collect()
    assert np.mean([r.lang_pred == list(syllables)[r.doc_id % 3] for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts_have_a_language_or_none(odd_docs, odd_rows, no_docs):
    labelled = odd_docs.withColumnRenamed("source", "lang")
    model = train_language_model(labelled)
    got = identify_languages(labelled, model).collect()
    plain = sorted(low(i) for i, t, *_ in odd_rows if not t or not any(c.isalpha() for c in t))
    assert sorted(low(r.doc_id) for r in got if r.lang_pred == "und") == plain
    assert train_language_model(no_docs.withColumnRenamed("source", "lang")) is None
    assert {r.lang_pred for r in identify_languages(odd_docs, None).collect()} == {"und"}


def test_empty_tables(no_docs):
    assert line_quality(no_docs).count() == 0
    assert encode_documents(no_docs, read_ranks()).count() == 0
    assert score_documents(no_docs, F.lit(False)).count() == 0
    assert identify_languages(no_docs, None).count() == 0


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² ① 7", "x"), (2, "½ é", "x"), (3, "some words", "x")], "doc_id long, text string, lang string")
    got = identify_languages(docs, train_language_model(docs)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {1: "und", 2: "x", 3: "x"}
