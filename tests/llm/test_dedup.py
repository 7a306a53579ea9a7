from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash

from tests.llm.conftest import prose
from tidewatch.llm.components import component_labels
from tidewatch.llm.content_sort import exact_groups
from tidewatch.llm.sentence_spans import cut_sentences, remove_repeated_spans, sentences
from tidewatch.llm.simhash import links_at_key, near_duplicates, variants

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def low(i):
    """Orders ids with null first, as Spark does."""
    return (i is not None, i or 0)


def equal_groups(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), low(i), i))
    return {k: (min(v, key=lambda x: x[:2])[2], len(v)) for k, v in groups.items()}


def test_exact_groups_match_a_dictionary_of_texts(odd_docs, odd_rows):
    groups = equal_groups(odd_rows)
    expected = sorted((low(i), *groups[k := SPACE.sub("", text or "")], hashlib.sha256(k.encode()).hexdigest())
                      for i, text, *_ in odd_rows)
    got = exact_groups(odd_docs).collect()
    assert sorted((low(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    # One row of each group stays, also where a row is repeated.
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_a_text_with_very_many_copies_spreads_over_ranges_and_stays_one_group(spark):
    hot = "the same text everywhere"
    rows = [(i, hot if i % 3 else f"text {i}") for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = {r.doc_id: (r.keep_id, r.group_size) for r in got}
    assert all(sizes[i] == ((1, 2000) if i % 3 else (i, 1)) for i in range(3000))


def simhash_by_hand(text):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = [0] * 64
    for s in shingles:
        h = xxhash.xxh64_intdigest(s.encode(), 42)
        for b in range(64):
            votes[b] += h >> b & 1
    return sum(1 << b for b in range(64) if votes[b] * 2 > len(shingles))


def linked(fps, distance):
    """Smallest index that chains of links reach, by checking all pairs."""
    label = list(range(len(fps)))
    for _ in fps:
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= distance:
                    label[i] = min(label[i], label[j])
    return label


def test_near_duplicates_match_all_pairs(odd_docs, odd_rows):
    fps = [simhash_by_hand(text) for _, text, *_ in odd_rows]
    label = linked(fps, 3)
    ids = [low(r[0]) for r in odd_rows]
    # A group's name is its smallest id that is not null.
    least = {c: min((i for i, k in zip(ids, label) if k == c and i[0]), default=(False, 0)) for c in set(label)}
    expected = sorted((i, f"{fp:016x}", least[c]) for i, fp, c in zip(ids, fps, label))
    got = near_duplicates(odd_docs).collect()
    assert sorted((low(r.doc_id), r.fingerprint, low(r.component_id)) for r in got) == expected


def test_fingerprints_up_to_three_bits_apart_meet_at_a_key(spark):
    rng = random.Random(1)
    for bits in [(), (3,), (3, 60), (1, 2, 3), (1, 20, 40), (1, 2, 40), (15, 16, 63), (61, 62, 63)]:
        a = rng.getrandbits(64)
        b = a ^ sum(1 << x for x in bits)
        pair = spark.createDataFrame([tuple(int(np.uint64(x).astype(np.int64)) for x in (a, b))], "a long, b long")
        keys = pair.select(variants(pair.a).alias("a"), variants(pair.b).alias("b")).first()
        assert set(keys.a) & set(keys.b), bits
        assert len(set(keys.a)) == len(keys.a) == 196
        assert all((np.uint64(k % 2**64) ^ np.uint64(a)).item().bit_count() <= 17 for k in keys.a)


def test_links_at_a_key_connect_what_chains_of_steps_connect():
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    fps = sorted({centre ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 6))) for _ in range(60)})
    links = links_at_key(np.array(fps, dtype=np.uint64), 2)
    label = {f: f for f in fps}
    for _ in fps:
        for a, b in links:
            a, b = a % 2**64, b % 2**64
            assert (a ^ b).bit_count() <= 2
            label[a] = label[b] = min(label[a], label[b])
    assert [fps.index(label[f]) for f in fps] == linked(fps, 2)
    assert len(links) < len(fps)


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(8, 40)] + [(5, 5), (3, 2), (2, 3), (2, 3)]
    labels = {r.node: r.label for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert labels == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)} | {2: 2, 3: 2}


def test_sentences_join_to_the_text(odd_rows):
    for _, text, *_ in odd_rows:
        assert "".join(sentences(text or "")) == (text or "")


def test_repeated_passage_is_cut_from_all_but_its_first_document(spark):
    passage = "This passage was written once. It has been copied into many pages since. Nobody knows who wrote it first."
    rows = [(i, prose(i, 4) + "\n" + passage + "\n" + prose(50 + i, 4)) for i in range(5)] + [(9, prose(9))]
    got = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [passage in got[i].text for i in range(5)] == [True, False, False, False, False]
    assert [got[i].n_removed for i in (0, 1, 2, 3, 4, 9)] == [0, 3, 3, 3, 3, 0]
    assert all(got[i].text == t.replace(passage + "\n", "" if i else passage + "\n") for i, t in rows)


def test_passage_inside_longer_sentences_is_cut_where_its_clauses_line_up(spark):
    passage = ("the keeper of the northern light wrote down every ship that passed, its flag and its heading, "
               "the state of the sea at noon, and whether the lamp had needed oil; on quiet days he drew birds, "
               "which his daughter later coloured in with tea and ink")
    rows = [(i, f"{prose(i, 3)} Somebody with the number {i} told us that {passage} until year {i} came. {prose(9 + i, 3)}")
            for i in range(3)]
    got = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1]
    for i in (1, 2):
        assert "its flag" not in got[i].text and "drew birds" not in got[i].text
        assert prose(i, 3) in got[i].text and prose(9 + i, 3) in got[i].text


def test_passages_without_punctuation_or_spaces_are_cut(spark):
    rng = random.Random(4)
    plain = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    # Made-up text: letters in random order.
    chinese = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    passage, letters = plain(55), chinese(120)
    rows = [(i, f"{plain(30)} {passage} {plain(30)}") for i in range(2)]
    rows += [(i, chinese(60) + letters + chinese(60)) for i in (2, 3)] + [(i, letters + "。" + letters[::-1]) for i in (4, 5)]
    got = {r.doc_id: r.text for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1] and got[2] == rows[2][1]
    assert 60 <= len(got[1].split()) < 85 and rows[1][1].startswith(got[1][:150])
    assert 120 <= len(got[3]) < 160
    assert got[5] == ""


def test_repeated_spans_match_a_dictionary_of_runs(odd_docs, odd_rows):
    run, least = 3, 15
    first, documents = {}, sorted({(low(i), t or "") for i, t, *_ in odd_rows})
    runs = {}
    for i, text in documents:
        split = [s.lower().split() for s in sentences(text)]
        runs[i, text] = []
        for k in range(len(split)):
            end, span = k, []
            while end < len(split) and (end - k < run or len(span) < least):
                span += split[end]
                end += 1
            if len(span) >= least and (end - k >= run or k == 0):
                runs[i, text].append((k, " ".join(span)))
    places = {}
    for (i, text), found in runs.items():
        for k, s in found:
            places.setdefault(s, []).append((i, text, k))
    for s, at in places.items():
        first[s] = min(at, key=lambda x: (x[0], x[2]))
    expected = []
    for i, t, *_ in odd_rows:
        starts = [k for k, s in runs[low(i), t or ""] if first[s] != (low(i), t or "", k)]
        expected.append((low(i), *cut_sentences(t or "", starts, run, least)))
    got = remove_repeated_spans(odd_docs).collect()
    assert sorted((low(r.doc_id), r.text, r.n_removed) for r in got) == sorted(expected)


def test_empty_tables(no_docs):
    assert exact_groups(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
    assert remove_repeated_spans(no_docs).count() == 0
