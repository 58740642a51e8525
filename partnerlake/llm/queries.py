"""Corpus jobs over a folder that holds the tables documents, pages, benchmark and labels."""

from __future__ import annotations

import os
import secrets
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.llm import (decontaminate, host_rules, line_dedup, manifest, pieces, repeated_passages, search,
                             sharding, simhash, surrogates, url_reputation, warc)
from partnerlake.llm.storage import new_folder, stored

MIN_LINE_DOCS = 10   # documents with a line from which on it is boilerplate
SHARDS = 16
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
NO_DATE = "1970-01-01T00:00:00Z"  # pages carry no time of capture


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model(spark: SparkSession) -> bytes:
    """The 32k-piece model in the folder of the environment variable TOKENIZER_DIR."""
    return pieces.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def private_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates for private data. The setting partnerlake.surrogate.key
    keeps surrogates alike between runs; without it, each run has a new key."""
    key = spark.conf.get("partnerlake.surrogate.key", None) or secrets.token_hex(32)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_private(docs, key.encode())


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the digest of what stays of each document without boilerplate lines."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    cleaned = line_dedup.LineIndex.build(docs, MIN_LINE_DOCS).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, index them, and read each capture back by its address."""
    pages = _table(spark, root, "pages")
    folder = new_folder(spark, "captures")
    entries = stored(warc.write_archives(pages, folder, NO_DATE), "capture-entries")
    found = warc.CaptureIndex.build(entries, folder).lookup(pages)
    return found.select(F.col("capture").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of their decoding."""
    model = piece_model(spark)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    coded = pieces.encode(docs, model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"))
    return pieces.decode(coded, model).select("doc_id", "n_tokens", "ids_sha256",
                                              F.sha2("text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, in shards of nearly equal bytes. Adding a shard
    moves other cuts too, so none is named in advance (grown_shard)."""
    placed = sharding.shard_by_size(_table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return decontaminate.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return host_rules.judge(docs).select("doc_id", "rules.*", "kept")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's address. The last number of a path is the id of the document that
    the page shows, whose labels say whether it is bad: toxic or of low quality."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    document = F.regexp_extract(url_reputation.split_url(F.col("url"))[1], r"(\d{1,18})\D*$", 1)
    labels = _table(spark, root, "labels").select(
        F.col("doc_id").alias("of"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    outcomes = pages.select("url", document.try_cast("bigint").alias("of")).join(labels, "of").select("url", "bad")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle tree over all documents, with a proof of each, checked against a copy in which a third
    of the texts lost their capital letters: only documents that really changed must fail."""
    docs = _table(spark, root, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    damaged = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    received = manifest.row_digest("doc_id", "source", "lang", "n_chars", F.when(damaged, lowered).otherwise(F.col("text")))
    tree = manifest.Manifest.build(docs, ["doc_id", "source", "lang", "n_chars", "text"], group="lang", order="doc_id",
                                   carried={"doc_id": F.col("doc_id"), "received": received})
    proof = F.array_join(F.flatten(F.transform(F.arrays_zip("before", "after"), lambda p: F.array(p["before"], p["after"]))), "")
    return (tree.prove().withColumn("folded_root", manifest.fold(F.col("received"), F.col("before"), F.col("after")))
            .select("doc_id", F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), F.lit(tree.root).alias("root"),
                    F.sha2(proof, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == tree.root).alias("verified")))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    found = search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and the digest of what stays of each document without passages of 13 words or more
    that a document of smaller id has too."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
