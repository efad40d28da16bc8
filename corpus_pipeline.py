"""From raw documents to token ids for training a language model.

Each stage works on all documents that the one before it kept: poor documents
go, one document of every group of near copies stays, documents that hold
benchmark passages go, secrets are masked, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reamwise.llm.decontamination import without_leaks
from reamwise.llm.jobs import line_model, piece_model
from reamwise.llm.near_duplicates import near_duplicates
from reamwise.llm.pieces import encode_pieces
from reamwise.llm.quality_rules import quality_rules
from reamwise.llm.secrets import mask_secrets
from reamwise.llm.tables import read_corpus, settle


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules(docs, line_model(spark, sf_dir)).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose sets of five-word shingles are at least 80 percent alike.

    Of rows that repeat a doc_id one stays, the first by text; rows without an id are left alone.
    """
    marked = near_duplicates(docs, width=5, percent=80).where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
    # Written tables have a known size, so short ones are broadcast and the texts stay where they are.
    special = settle(marked.where("not kept or n_rows > 1"), "special")
    repeated = settle(special.where("kept").select("doc_id"), "repeated")
    first = Window.partitionBy("doc_id").orderBy("text", *[c for c in docs.columns if c not in ("doc_id", "text")])
    one = docs.join(repeated, "doc_id", "left_semi").withColumn("_turn", F.row_number().over(first)).where("_turn = 1")
    return docs.join(special, "doc_id", "left_anti").select(docs.columns).unionByName(one.select(docs.columns))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked; a column n_chars is brought up to date."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), piece_model()).select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("secret scans", hide_secrets),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, each result written as Parquet and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
