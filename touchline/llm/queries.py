"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and
``pages`` of one folder.  Each takes a session and the folder, and returns one row
per document (or page, or training sequence)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    alignment, boilerplate, decontamination, language, packing, personal, quality, repeats, rules, scoring, similarity,
    toxicity,
)
from touchline.llm.labels import fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language and confidence of every document, and whether it is sure enough to keep."""
    docs = _table(spark, root, "documents")
    model = language.fit_languages(docs)
    found = language.identify_languages(docs, model, F.col("lang"), None, F.col("source"), keep=["doc_id", "lang"])
    return found.withColumn("kept", language.in_known_language())


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page from its text, html tag, address suffix and host."""
    pages = language.page_parts(_table(spark, root, "pages"))
    model = language.fit_languages(pages, "declared")
    return language.identify_languages(pages, model, F.col("declared"), F.col("suffix"), F.col("host"),
                                       keep=["page_id", "host", "suffix", "declared"])


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = _table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return boilerplate.drop_boilerplate(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training sequences, with length bucket, batch and slot."""
    return packing.pack(_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return similarity.near_duplicates(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    found = repeats.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", F.col("text_bytes").alias("n_bytes"),
                        (F.col("text_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality(docs, _table(spark, root, "labels"), ~held_out)
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in each document, and how many words they cover."""
    found = decontamination.find_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"),
                                         keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    hit = decontamination.hit_words(F.col("matches"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = scoring.score_documents(_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned quality rules."""
    docs = _table(spark, root, "documents")
    learned = rules.learn_rules(docs, _table(spark, root, "labels"))
    return rules.with_statistics(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rules.base_failed().alias("base_failed"), rules.keep_expression(learned).alias("kept"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all findings."""
    found = personal.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("findings", lambda f: f["base"])
    return found.select("doc_id", *[personal.count_of(F.col("findings"), d.kind).alias(f"n_{d.kind}")
                                    for d in personal.BASE],
                        F.sha2(personal.as_text(base), 256).alias("base_sha256"),
                        personal.as_text(F.col("findings")).alias("spans"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual their pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json",
                                  f"{folder}/piece_bpe_32k.model")
