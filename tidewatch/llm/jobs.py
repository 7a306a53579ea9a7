"""Corpus jobs over the project's tables: each takes ``(spark, data_dir)`` and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.backoff_lm import score_documents
from tidewatch.llm.byte_bpe import encode_documents, read_ranks
from tidewatch.llm.byte_cnn import identify_languages, train_language_model
from tidewatch.llm.columns import id_share
from tidewatch.llm.content_sort import exact_groups
from tidewatch.llm.license_notices import NOTICES
from tidewatch.llm.license_scan import scan_licenses
from tidewatch.llm.line_quality import line_quality
from tidewatch.llm.mixing import mix_sources, tempered_parts
from tidewatch.llm.sentence_spans import remove_repeated_spans
from tidewatch.llm.simhash import near_duplicates
from tidewatch.llm.url_rules import judge_urls
from tidewatch.llm.warc import archive_round_trip
from tidewatch.llm.whitening import whiten, whole_vector
from tidewatch.sources.tables import read_table

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
# Where no rule speaks: programs, archives, media and pages behind a log-in hold no text worth keeping.
URL_PATTERNS = dict.fromkeys([
    "*/*.exe", "*/*.msi", "*/*.apk", "*/*.dmg", "*/*.iso", "*/*.zip", "*/*.tar.gz", "*/*.jpg", "*/*.png", "*/*.gif",
    "*/*.mp3", "*/*.mp4", "*/login", "*/login/", "*/*/login", "*/signup", "*/cart", "*/checkout/*", "*/wp-admin/*",
    "*/cgi-bin/*"], "block")

LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back in chunks and list the records."""
    return archive_round_trip(read_table(spark, data_dir, "pages"))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of the four fifths that are not held out."""
    return score_documents(read_table(spark, data_dir, "documents"), id_share(F.col("doc_id"), 5) == 1)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and reject those that are short, repetitive or mostly boilerplate."""
    return line_quality(read_table(spark, data_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from all documents that an earlier document already holds."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in a stream that lifts small sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_parts(docs)).select("row.doc_id", "row.source", "block", "slot", "slot_row")


def group_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are equal but for white space and say which one stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked by at most three differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_share(F.col("doc_id"), 4) == 2
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token ids and check them by decoding."""
    return encode_documents(read_table(spark, data_dir, "documents"), read_ranks(), with_tokens=False)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES, URL_PATTERNS)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all embeddings on their 32 leading components, each with unit variance."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_vector(F.col("embedding")).alias("x"))
    return whiten(vectors, vector_col="x").withColumn("deviation", F.col("deviation").try_cast("long"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that all documents name, by set phrases and by whole notices."""
    found = scan_licenses(read_table(spark, data_dir, "documents"), NOTICES, LICENSE_PHRASES)
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"))
