"""From raw documents to token ids: quality rules, boilerplate lines, near duplicates, benchmark
passages, SentencePiece ids.

`run` applies the stages in order. Each reads all that the one before kept, from Parquet in the
shared work folder, so a failed stage can be repeated alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlake.llm import decontaminate, host_rules, line_dedup, pieces, queries, simhash
from partnerlake.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule or come from a distrusted source."""
    return host_rules.good_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; the length column follows the text."""
    columns = docs.columns
    cleaned = line_dedup.LineIndex.build(docs, queries.MIN_LINE_DOCS).clean(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id from each near-duplicate group."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document; the ids take the place of its text."""
    texts = docs.select("doc_id", "lang", "source", "text")
    return pieces.encode(texts, queries.piece_model(spark)).drop("text").withColumn("n_tokens", F.size("ids"))


STAGES = [("quality rules", quality_rules), ("line dedup", line_deduplication),
          ("SimHash near-dedup", near_duplicates), ("benchmark decontamination", benchmark_passages),
          ("SentencePiece encoding", token_ids)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents in `sf_dir` that pass all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
