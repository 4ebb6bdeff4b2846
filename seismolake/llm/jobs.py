"""Jobs over landed tables: each takes the session and the folder with the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm import (
    class_model,
    cover_tree,
    licences,
    line_quality,
    main_text,
    mixing,
    packing,
    permutation_index,
    resampling,
    secrets,
    shingle_join,
    token_links,
    toxicity,
)
from seismolake.llm.tables import load


def fold(doc_id: Column) -> Column:
    """One of five folds, by a checksum of the id as text; null without an id."""
    return F.crc32(doc_id.cast("string")) % 5


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return shingle_join.near_duplicates(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 is held out from learning."""
    documents = load(spark, data_dir, "documents")
    model = toxicity.train(documents, load(spark, data_dir, "labels"), fold(F.col("doc_id")) != 0)
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(True))
    predicted = (F.col("score") >= 0.5).cast("int")
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    documents = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    rows = mixing.copies(documents, weights=(5, 2, 1), share=1.5, max_repeats=2)
    taken = (F.col("_size") * F.col("_copies")).alias("taken")
    return rows.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), taken
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and licence notices among the documents and their lines."""
    return licences.scan(load(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    rows = line_quality.judge(load(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "shared_words"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their spans, and all spans."""
    rows = secrets.scan(load(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = map(count, secrets.BASE_KINDS)
    return rows.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, with the place of every part."""
    rows = packing.pack(load(spark, data_dir, "documents"))
    pieces = F.transform("pieces", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["part"].alias("part"), p["n_words"].alias("n_words")))
    return rows.withColumn("pieces", pieces)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a class-based bigram model; fold 1 is held out from learning."""
    documents = load(spark, data_dir, "documents")
    learn = F.coalesce(fold(F.col("doc_id")) != 1, F.lit(False))
    rows = class_model.score_held_out(documents, learn)
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(True)).alias("held_out")
    return rows.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    rows = main_text.main_texts(load(spark, data_dir, "pages"))
    return rows.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return cover_tree.near_duplicates(load(spark, data_dir, "embeddings"))


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_links.align(load(spark, data_dir, "documents"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, one in twenty."""
    return resampling.resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every embedding whose id is divisible by twenty."""
    return permutation_index.nearest(load(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
