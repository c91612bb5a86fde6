"""From raw documents to token files: rules, near duplicates, benchmark leaks, source mix, tokens.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with all their
columns.  ``run`` writes each stage's result as Parquet in the shared folder and reads it
again, so a stopped run loses one stage at most.  Rows without a doc_id cannot be referred
to, so no stage judges them: they pass.  Rows with equal ids share their verdicts.
Verdicts grow in number with the documents, so they are sorted and merged at any size
and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import find_leaks
from fleetlake.llm.jaccard_join import join_similar
from fleetlake.llm.jobs import rotating_weights, table, token_digests, tokenizer_path
from fleetlake.llm.quality_rules import judge_quality
from fleetlake.llm.source_mixing import mix_sources
from fleetlake.llm.storage import materialise


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rejected = judge_quality(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(rejected.hint("merge"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the smallest id; repeated rows go."""
    others = join_similar(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item or an edited copy of one."""
    leaks = find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaks.hint("merge"), "doc_id", "left_anti")


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the mix."""
    mix = mix_sources(docs, rotating_weights(docs)).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = docs.alias("d").join(mix.hint("merge").alias("m"), F.col("d.doc_id") == F.col("m.doc_id"), "left")
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce("m.copies", F.lit(1)))).alias("copy")
    return taken.select(F.struct("d.*").alias("row"), copies).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of the mix to files; returns each document's place and digest."""
    return token_digests(docs, tokenizer_path())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_weight),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last stage's result."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
