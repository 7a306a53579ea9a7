from __future__ import annotations

import base64
import fnmatch
import hashlib
import io
import random

from tidewatch.llm.url_rules import WildcardAutomaton, judge_urls, url_rule
from tidewatch.llm.warc import archive_round_trip, read_chunks, record_chunks, write_archives
from tidewatch.workspace import new_work_dir

# Made-up pages: copies, an empty and a missing body, text that looks like a record, and a repeated row.
PAGES = [(5, "http://a.example/x", "<p>copy</p>", 1), (2, "http://a.example/y", "<p>copy</p>", 1),
         (9, None, "<p>copy</p>", 1), (3, "http://b.example/ \r\nz", "", 1), (4, "", None, 1),
         (6, "http://c.example/", "one\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", 1),
         (7, "http://d.example/", "é" * 70000, 1), (2, "http://a.example/y", "<p>copy</p>", 1)]


def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int")


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_return_every_page(spark):
    first = {}
    for i, _, html, _ in PAGES:
        first[html or ""] = min(i, first.get(html or "", i))
    expected = sorted((i, len((h or "").encode()), sha1(h), *(("response", -1) if first[h or ""] == i else
                       ("revisit", first[h or ""]))) for i, _, h, _ in PAGES)
    got = archive_round_trip(pages(spark)).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type,
                   -1 if r.refers_to is None else r.refers_to) for r in got) == expected
    assert archive_round_trip(pages(spark).limit(0)).count() == 0


def test_small_payloads_are_never_revisits(spark):
    got = archive_round_trip(pages(spark), min_revisit_bytes=100).collect()
    assert {r.record_type for r in got} == {"response"}


def test_chunks_join_to_the_payload_and_carry_running_digests(spark):
    path = new_work_dir(spark, "chunks")
    write_archives(pages(spark), path)
    rows = read_chunks(spark, path, chunk_bytes=50_000).filter("record_id = 'urn:page:7'").orderBy("chunk_no").collect()
    payload = ("é" * 70000).encode()
    assert [len(r.data) for r in rows] == [50_000, 50_000, 40_000]
    assert b"".join(r.data for r in rows) == payload
    for r, end in zip(rows, (50_000, 100_000, 140_000)):
        assert (r.payload_bytes, r.is_last) == (end, end == 140_000)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload[:end]).digest()).decode()


def test_reads_records_of_other_kinds():
    # Made up: an information record without an HTTP header, as crawlers put first.
    data = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/warc-fields\r\n"
            b"Content-Length: 8\r\n\r\nsoftware\r\n\r\n")
    rows = list(record_chunks(io.BufferedReader(io.BytesIO(data * 2)), 5, True))
    assert [(r[1], r[6], r[7], r[10]) for r in rows] == [("warcinfo", 0, False, b"softw"), ("warcinfo", 1, True, b"are")] * 2


def test_automaton_matches_like_single_globs():
    rng = random.Random(3)
    globs = ["".join(rng.choices("ab*?", k=rng.randint(0, 12))) for _ in range(80)]
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 15))) for _ in range(200)]
    tokens = [[{"*": -1, "?": -2}.get(c, ord(c)) for c in g] for g in globs]
    got = WildcardAutomaton(tokens).matches([t.encode() for t in texts])
    assert got.shape == (200, 80)
    assert all(got[i, j] == fnmatch.fnmatchcase(t, g) for i, t in enumerate(texts) for j, g in enumerate(globs))


def test_longest_rule_wins_and_hosts_include_subdomains(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = {"http://WWW.Example.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "https://example.org/en#top": ("example.org", "/en", "org/", "allow"),
            "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "https://example.org": ("example.org", "", None, "allow"),
            "https://a.com/de": ("a.com", "/de", None, "allow"), "https://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
            "https://x.net/setup.exe": ("x.net", "/setup.exe", None, "block"),
            "https://x.net/v2.exercises/lesson": ("x.net", "/v2.exercises/lesson", None, "allow"),
            "https://x.net/?u=http://a.com/de/": ("x.net", "/", None, "allow"), "no address": ("", "", None, "allow"),
            "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://É.org/": ("É.org", "/", "org/", "allow"),
            "http://x.net/" + "a" * 9000 + ".exe": ("x.net", "/" + "a" * 9000 + ".exe", None, "block")}
    table = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = judge_urls(table, rules, {"*/*.exe": "block"}).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())
    assert judge_urls(table.limit(0), rules).count() == 0
    assert url_rule("a/")[-3:] == [255, ord("/"), -1]
