"""The operators over whole tables, with their standard parameters.

Every job takes a session and a folder with one Parquet table for each name
(documents, benchmark, labels, pages, embeddings).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark.llm import centroids, chat, licenses, line_dedup, main_text, neighbours, ngram_join, phrase_index, phrases, pieces, top_products, toxicity, warc
from vaxspark.llm.work import work_folder

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and list what it holds."""
    path = work_folder(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    records = warc.reassemble(warc.read_archive(spark, path))
    revisit = F.col("kind") == "revisit"
    # A revisit has no content; its headers describe that of the response.
    length = F.regexp_extract(F.col("block").cast("string"), r"Content-Length: (\d+)", 1)
    return records.select(
        "page_id",
        F.when(revisit, length.cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where("id % 20 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, how many of them are dropped, and a digest of the rest."""
    done = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out() -> Column:
    """A fifth of all documents, kept from training to measure models on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry which license notice."""
    return licenses.scan_licenses(_table(spark, folder, "documents"), licenses.notices(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark item."""
    found = phrase_index.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and whether they decode to its text."""
    model = pieces.PieceModel(tokenizer_path())
    encoded = pieces.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode_tokens(encoded, model)
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("▁"), F.lit(" "))
    return decoded.select("doc_id", F.coalesce(F.size("tokens"), F.lit(0)).alias("n_tokens"), "tokens", (F.col("decoded") == text).alias("intact"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) with the chat template
    and digest what can be read back from the result."""
    formatted = chat.format_replies(chat.conversation_messages(conversations))
    read = chat.read_conversations(formatted).join(formatted.select("leaf", F.char_length("formatted").cast("long").alias("formatted_chars")), "leaf")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"), main_text.train_block_tree(spark))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), width=4, percent=85).select("doc_id", "n_shingles", "component_id")


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def top_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every 50th vector."""
    vectors = _vectors(spark, folder)
    found = top_products.top_products(vectors, vectors.where("id % 50 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return phrases.collocations(_table(spark, folder, "documents").select("lang", "text"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster around one of 16 centroids."""
    done = centroids.cluster_vectors(_vectors(spark, folder))
    return done.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
