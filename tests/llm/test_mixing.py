from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.conftest import prose
from tests.llm.test_dedup import low
from tidewatch.llm.mixing import REST, cycle, mix_sources, phases, pool_order, tempered_parts


def test_every_prefix_of_a_cycle_is_less_than_one_block_off():
    for parts in ({"a": 1}, {"a": 5, "b": 3, "c": 2}, {"a": 97, "b": 1, "c": 1, "d": 1}, {str(i): i for i in range(1, 30)}):
        slots, total = cycle(parts), sum(parts.values())
        assert sorted(x for s in slots.values() for x in s) == list(range(total))
        for source, at in slots.items():
            done = 0
            for t in range(total):
                done += t in at
                assert abs(done - (t + 1) * parts[source] / total) < 1


def test_sources_that_run_out_leave_their_slots_to_the_others():
    blocks = {"a": 3, "b": 40, "c": 11, "d": 0}
    rows = phases({"a": 5, "b": 1, "c": 2, "d": 9}, blocks)
    placed = []
    for source, first, end, start, length, slots in rows:
        placed += [(start + (b - first) // len(slots) * length + slots[(b - first) % len(slots)], source)
                   for b in range(first, end)]
    assert sorted(x for x, _ in placed) == list(range(54))
    assert Counter(s for _, s in placed) == {"a": 3, "b": 40, "c": 11}


def test_mixed_stream_follows_the_weights_and_keeps_all_rows(spark):
    rows = [(i, "big" if i % 10 else "small", "clash") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    got = mix_sources(docs, {"big": 2, "small": 1}, block_rows=10).orderBy("slot", "slot_row").select("row.*").collect()
    assert sorted(map(tuple, got)) == sorted(rows)
    small = 0
    for n, r in enumerate(got[:1200], 1):  # the small source lasts for 120 blocks
        small += r.source == "small"
        assert abs(small - n / 3) < 10


def test_every_prefix_of_a_pool_is_less_than_one_block_off():
    for weights in ([1] * 50, [60, 30, *[1] * 40], list(range(1, 40))):
        blocks, total = 20, sum(weights)
        order = pool_order([(str(i), blocks * w, w) for i, w in enumerate(weights)])
        done = Counter()
        for t, (name, block) in enumerate(order, 1):
            assert block == done[name]
            done[name] += 1
            assert all(abs(done[str(i)] - t * w / total) < 1 + 1e-6 for i, w in enumerate(weights))
        assert done == {str(i): blocks * w for i, w in enumerate(weights)}


def test_small_sources_get_the_share_of_their_own_size(spark):
    rows = [(i, f"s{i % 150}") for i in range(3000)] + [(9000 + i, "large") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    parts = tempered_parts(docs, named=10)
    assert len(parts) == 11 and abs(parts[REST] / parts["s0"] - 141) < 15
    placed = mix_sources(docs, parts, block_rows=1).orderBy("slot", "slot_row").select("row.*").collect()
    assert sorted(map(tuple, placed)) == sorted(rows)
    early = Counter(r.source for r in placed[:1500])
    assert all(7 <= early[f"s{i}"] <= 11 for i in range(150))


def test_odd_rows_and_pooled_sources(odd_docs, odd_rows, no_docs):
    parts = tempered_parts(odd_docs, named=1)
    assert set(parts) == {"host0", REST} or set(parts) == {"host1", REST}
    got = mix_sources(odd_docs, parts, block_rows=2).collect()
    assert sorted((low(r.row.doc_id), r.row.text or "") for r in got) == sorted((low(r[0]), r[1] or "") for r in odd_rows)
    assert mix_sources(no_docs, tempered_parts(no_docs)).count() == 0


def test_stages_keep_columns_and_remove_copies(spark, odd_docs, odd_rows, data_root):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == odd_docs.columns, name
    left = Counter(r.doc_id for r in docs.collect())
    assert left[0] + left[12] + left[13] + left[14] == 1  # copies of one text
    assert left[1] == 1  # one copy of the repeated row
    assert left[None] and not left[5]  # equal texts of equal length: the row without an id sorts first
    assert all(left[i] for i in range(2, 12) if i != 5) and not left[16] and not left[17]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert tokens.count() == sum(left.values())


def test_each_deduplication_stage_leaves_one_of_repeated_rows_and_of_rows_without_an_id(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (None, prose(3)), (None, prose(3)), (4, prose(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_equal, corpus_pipeline.drop_near):
        assert Counter(r.doc_id for r in stage(spark, docs, "").collect()) == {1: 1, 2: 1, None: 1}


def test_tokens_keep_the_order_of_the_mixed_stream_over_several_files(spark, tmp_path):
    rows = [(i, "word " * (1 + i * i % 4001)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(7, "doc_id")
    docs.sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 50).parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    assert len(stored.inputFiles()) > 7
    got = corpus_pipeline.tokenize(spark, stored, "").select("position", "doc_id").collect()
    assert sorted(map(tuple, got)) == [(i, i) for i in range(600)]


def test_pipeline_runs_on_the_document_table(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert documents / 2 < result.count() < documents
