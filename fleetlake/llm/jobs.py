"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm import language_id, quality_classifier
from fleetlake.llm.decontamination import find_leaks
from fleetlake.llm.jaccard_join import join_similar
from fleetlake.llm.lm_scoring import score_documents
from fleetlake.llm.quality_rules import judge_quality
from fleetlake.llm.sampling import fold
from fleetlake.llm.source_mixing import mix_sources
from fleetlake.llm.substring_dedup import remove_repeated_passages
from fleetlake.llm.token_files import read_tokens, write_tokens
from fleetlake.llm.warc import read_archives, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words remain after removing 13-word passages of earlier documents, and their digest."""
    kept = remove_repeated_passages(table(spark, folder, "documents"), window=13)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return kept.select("doc_id", "n_words", n_removed.alias("n_removed"),
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the aligned words and the score."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learned from good texts outside the held-out fold."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    trusted = labels.filter((F.col("quality") == 1) & (fold("doc_id") != 0))
    model = quality_classifier.train(docs.filter(fold("doc_id") != 0), trusted)
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources in code-point order, null last (one row per source)."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), place % 3 + 1))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of 1.5 times the corpus with weighted sources."""
    docs = table(spark, folder, "documents")
    return mix_sources(docs, rotating_weights(docs), share=1.5, most=2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "finish")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from documents outside the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(fold("doc_id") != 0))
    return language_id.identify(docs, model).select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, rule votes and the resulting verdict for each document."""
    found = judge_quality(table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its number of links to different texts."""
    return join_similar(table(spark, folder, "documents"), threshold=0.8, run_words=5)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report what reading them back finds."""
    found = read_archives(write_archives(table(spark, folder, "pages"), revisit_from=0), payloads=False)
    page = lambda urn: F.expr(f"cast(nullif(substr({urn}, length('urn:page:') + 1), '') as long)")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the token ids of ``docs`` to files and report each document's place and digest as read back."""
    return read_tokens(write_tokens(docs, tokenizer, end_id=0)).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and report each document's place and digest as read back."""
    return token_digests(table(spark, folder, "documents"), tokenizer_path())


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document, learned from documents outside the held-out fold."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_documents(table(spark, folder, "documents"), vocabulary, fold("doc_id", 7) == 2)
