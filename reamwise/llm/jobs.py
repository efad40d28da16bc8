"""Corpus operators applied to whole tables: functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reamwise.llm.compression import fit_compression_model, score_quality
from reamwise.llm.decontamination import benchmark_leaks
from reamwise.llm.infilling import fill_in_middle, original_text
from reamwise.llm.language_model import score_texts, train_language_model
from reamwise.llm.languages import fit_languages, identify_languages
from reamwise.llm.near_duplicates import near_duplicates
from reamwise.llm.passages import shared_passages
from reamwise.llm.pieces import decode_pieces, encode_pieces
from reamwise.llm.quality_rules import LineModel, fit_line_model, quality_rules
from reamwise.llm.resampling import resample
from reamwise.llm.samples import labelled_sample, remainder
from reamwise.llm.secrets import find_secrets
from reamwise.llm.tables import read_corpus
from reamwise.llm.toxicity import fit_lexicon, score_toxicity


def piece_model(folder: str | None = None) -> str:
    """Path of the BPE piece model in the tokenizer folder (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text they decode to."""
    model_file = model_file or piece_model()
    docs = encode_pieces(read_corpus(spark, base, "documents").select("doc_id", "text"), model_file)
    return decode_pieces(docs.select("doc_id", "ids"), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, one document of each to keep."""
    return near_duplicates(read_corpus(spark, base, "documents"), width=2, percent=80)


def document_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, edited in at most a fifth of their words."""
    return benchmark_leaks(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))


def line_model(spark: SparkSession, base: str) -> LineModel:
    """The line labeller fitted on up to 1,500 good and 1,500 bad labelled documents."""
    sample = labelled_sample(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"), "quality", 1_500)
    return fit_line_model([t for t, _, _ in sample], [q == 1 for _, q, _ in sample])


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules(read_corpus(spark, base, "documents").select("doc_id", "text"), line_model(spark, base)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "content_share")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Number of secrets in every document, their places, and a digest of those of the three basic kinds."""
    found = find_secrets(read_corpus(spark, base, "documents"))
    basic = ("assign", "access", "hex")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in basic],
                        F.sha2(written(of_kinds(*basic)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labelled ones."""
    docs, held_out = read_corpus(spark, base, "documents"), remainder(F.col("doc_id"), 5) == 0
    sample = labelled_sample(docs, read_corpus(spark, base, "labels").where(~held_out), "toxic")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_lexicon(sample))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "n_matches")


def document_resemblance(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, by compression with examples from three quarters of the labelled ones."""
    docs, held_out = read_corpus(spark, base, "documents"), remainder(F.col("doc_id"), 4) == 2
    sample = labelled_sample(docs, read_corpus(spark, base, "labels").where(~held_out), "quality")
    scored = score_quality(docs.select("doc_id", "text"), fit_compression_model(sample))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a language model trained on six sevenths of them."""
    docs, held_out = read_corpus(spark, base, "documents").select("doc_id", "text"), remainder(F.col("doc_id"), 7) == 2
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words and more that documents share, edited in at most a fifth of their words."""
    return shared_passages(read_corpus(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by compression with examples from three quarters of the documents."""
    docs, held_out = read_corpus(spark, base, "documents"), remainder(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))


def document_infills(spark: SparkSession, base: str) -> DataFrame:
    """Form, cuts and digest of every document's fill-in-the-middle example, and the digest of the text restored from it."""
    made = fill_in_middle(read_corpus(spark, base, "documents").select("doc_id", "text"))
    restored = original_text(F.col("fim_text"), F.col("fim_form"))
    return made.select("doc_id", F.col("fim_tokens").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
                       F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def document_resample(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, with their ranks; every document is listed."""
    return resample(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))
