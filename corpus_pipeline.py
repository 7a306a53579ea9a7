"""From raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written
as Parquet and read again as the next stage's documents, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.byte_bpe import encode_documents, read_ranks
from tidewatch.llm.columns import in_stored_order, without_rejected
from tidewatch.llm.content_sort import exact_groups
from tidewatch.llm.line_quality import line_quality
from tidewatch.llm.mixing import mix_sources, tempered_parts
from tidewatch.llm.simhash import near_duplicates
from tidewatch.sources.tables import materialise, read_table


def keep_good_lines(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate, and take boilerplate lines out of the others."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    judged = line_quality(docs.select(others.alias("row"), "text", "source"), id_col="row").filter("kept")
    return judged.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_equal(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Of documents that are equal but for white space, keep the longest."""
    return without_rejected(docs, lambda texts: exact_groups(texts, "key"))


def drop_near(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return without_rejected(docs, lambda texts: near_duplicates(texts, "key").withColumn(
        "kept", F.col("key") == F.col("component_id")))


def mix(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Put the documents in the order of a stream that lifts small sources."""
    mixed = mix_sources(docs, tempered_parts(docs))
    return mixed.orderBy("slot", "slot_row").select("row.*")


def tokenize(_spark: SparkSession, docs: DataFrame, _data_dir: str) -> DataFrame:
    """Turn every text into token ids; ``position`` counts the documents in the order in which they were stored."""
    rows, files = in_stored_order(docs)
    keyed = rows.select(F.struct(F.col("row.doc_id").alias("id"), "file", "row_index").alias("key"), "row.text")
    tokens = encode_documents(keyed, read_ranks(), "key")
    return tokens.join(F.broadcast(files), F.col("key.file") == F.col("file")).select(
        F.col("key.id").alias("doc_id"), (F.col("start") + F.col("key.row_index")).alias("position"),
        *[c for c in tokens.columns if c != "key"])


STAGES = [
    ("quality rules", keep_good_lines),
    ("exact deduplication", drop_equal),
    ("near deduplication", drop_near),
    ("mixing sources", mix),
    ("tokenisation", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), "corpus")
    return docs
