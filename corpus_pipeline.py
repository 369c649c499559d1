"""From raw documents to training pieces, in five stages.

Every stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder with the other tables.  All but the last return the columns of
``docs``.  :func:`run` writes each result as Parquet before the next stage reads it.

Rows without an id pass every stage on their text alone; empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.llm import contamination, language_id, near_duplicates, pieces, secret_scan, texts
from countylake.sources.tables import read_table

#: A text of which no language has half the letters is not usable in any.
LEAST_LANGUAGE_SHARE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language; fill in missing languages.

    If no document is labelled, there is no language to learn: all texts with letters stay, without a language.
    """
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language_id.languages("text", model).alias("found"))
    kept = found.where((F.col("found.lang") != language_id.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SHARE))
    return kept.withColumn(
        "row", F.col("row").withField("lang", F.coalesce("row.lang", "found.lang"))
    ).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to at least 80 per cent.

    Texts decide, not ids: unrelated documents that share an id all stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    if not rows.where("id is not null").groupBy("id").count().where("count > 1").isEmpty():
        numbered = rows.withColumn("id", F.when(F.col("id").isNotNull(), F.monotonically_increasing_id()))
        rows = texts.stored(numbered, "numbered")
    groups = texts.stored(near_duplicates.near_duplicates(rows, "id"), "groups")
    copies = groups.where("not kept").select(F.col("doc_id").alias("id"))
    return rows.join(copies, "id", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = contamination.benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark"))
    return found.where(~contamination.is_contaminated(F.col("overlap"))).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random strings by a mark; every document stays."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the vocabulary pieces of every text, which is what a model is trained on."""
    return docs.select("*", pieces.piece_ids("text").alias("piece_ids"))


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = texts.stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
