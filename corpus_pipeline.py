"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept, is written to the shared folder
and read again, so a lost executor never repeats more than one stage. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark.llm.jobs import held_out, tokenizer_path
from vaxspark.llm.line_dedup import drop_repeated_lines
from vaxspark.llm.ngram_join import similar_documents
from vaxspark.llm.phrase_index import find_leaks
from vaxspark.llm.pieces import PieceModel, encode_texts
from vaxspark.llm.toxicity import fit_toxicity, score_toxicity
from vaxspark.llm.work import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat across documents; all documents stay."""
    done = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the
    smallest doc_id. Texts without words have no duplicates."""
    groups = similar_documents(docs).select("doc_id", "row_key", "linked")
    first = groups.where("linked is not null").groupBy("linked").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = first.select("first.row_key").union(groups.where("linked is null").select("row_key").distinct())
    rows = docs.withColumn("_key", F.xxhash64(F.col("doc_id"), F.col("text")))
    return rows.join(kept.withColumnRenamed("row_key", "_key"), "_key", "left_semi").dropDuplicates(["doc_id", "_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark).where("n_hit = 0").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's tokens and their number."""
    return encode_texts(docs, PieceModel(tokenizer_path())).withColumn("n_tokens", F.coalesce(F.size("tokens"), F.lit(0)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
