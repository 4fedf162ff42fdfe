"""Corpus queries over the tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.llm.chat_format import chat_texts
from launchlens.llm.decontamination import find_passages
from launchlens.llm.exact_dedup import exact_duplicates, normalised
from launchlens.llm.main_text import fit_main_text, main_text
from launchlens.llm.personal_data import PATTERNS, find_personal_data, span_list
from launchlens.llm.sentence_pieces import encode_pieces
from launchlens.llm.sharding import assign_shards
from launchlens.llm.similar_texts import similar_groups
from launchlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from launchlens.llm.url_filter import Rule, judge_urls, looks_bad
from launchlens.llm.warc import archive_folder, read_archives, write_archives
from launchlens.sources.feeds import table_path

URL_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def piece_vocabulary() -> str:
    """The public 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out():
    """Documents kept back from training, a fifth of all by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Toxicity learned from all labelled documents of the folder but those held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item, and which items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, data_dir, "benchmark"), with_text=False)
    return found.select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of those with the same text but for white space."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))
    found = exact_duplicates(documents)
    return found.select("document.doc_id", "keep_id", "group_size", "kept", "document.text_sha256")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations that no longer log begins with, as training texts."""
    return chat_texts(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page, by written rules or by the standing of its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", looks_bad(F.col("url"), F.col("html")).alias("bad"))
    return judge_urls(pages, URL_RULES, bad=F.col("bad")).select("page.page_id", "host", "path", "rule", "verdict", "bad_share",
                                               "bad_share_low")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in a reproducible shuffle into shards of equal row counts."""
    places = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return places.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written into WARC archives and read back from them, repeated payloads as revisits."""
    archives = write_archives(read_table(spark, data_dir, "pages"), archive_folder(spark))
    page = lambda c: F.regexp_extract(c, "([0-9-]+)$", 1).cast("long")
    return read_archives(archives, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "intact")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each page, without what surrounds it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text(pages, fit_main_text(pages)).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers, and words that give them away."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), with_text=False)
    counts = [F.size(F.array_remove("spans.kind", kind)) for kind in PATTERNS]
    counts = [(F.size("spans") - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(PATTERNS, counts)]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("document.doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among those whose five-word shingles are similar from 3/4 on."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with a check that they decode to its text."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), piece_vocabulary())
    return encoded.select("document.doc_id", F.size("pieces").alias("n_pieces"), "lossless", "pieces")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document with the passages that speak for it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(spark, data_dir), with_text=False)
    return scored.select("document.doc_id", "score", "passages").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages")
