"""The corpus jobs: each reads its tables from a folder and returns one result table.

The operators live in the modules of this package and keep their full results;
a job here picks the tables, the split into learning and held-out rows, and the columns to report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import dataset_slug
from countylake.llm import (
    archives,
    contamination,
    language_id,
    licences,
    near_duplicates,
    neighbours,
    pieces,
    quality,
    secret_scan,
    texts,
    token_counts,
    toxicity,
    vector_codes,
    whitening,
)
from countylake.sources.tables import read_table

#: Documents with more tokens do not fit a training context.
TOKEN_LIMIT = 4096


def _remainder(column: str, parts: int) -> Column:
    """A stable split of rows by the CRC-32 of their id."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(parts))


def page_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then look each capture up in the index and read it back."""
    pages = read_table(spark, source_dir, "pages")
    folder = texts.new_folder(spark, "archives")
    captures = archives.write_archives(pages, folder)
    index = archives.write_index(captures, folder)
    return archives.read_captures(captures, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    return neighbours.nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and which items they come from."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = contamination.benchmark_overlap(documents, read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("overlap")).alias("contaminated"),
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document's sentences name."""
    documents = read_table(spark, source_dir, "documents")
    return documents.select("doc_id", licences.licences("text").alias("found")).select(
        "doc_id", F.col("found.names").alias("licences"), "found.sentences"
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds credentials or random strings."""
    documents = read_table(spark, source_dir, "documents")
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    by_form = F.filter(spans, lambda s: s["kind"] != "random")
    return documents.select("doc_id", secret_scan.secrets("text").alias("spans")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.span_list(by_form).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(spans).alias("spans"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _remainder("doc_id", 4) == 2
    model = language_id.learn_languages(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language_id.languages("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from four fifths of the labels."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _remainder("doc_id", 5) == 0
    model = toxicity.learn_toxicity(documents, read_table(spark, source_dir, "labels").where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to at least 85 per cent."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"), threshold=0.85)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to its text again."""
    documents = read_table(spark, source_dir, "documents")
    encoded = documents.select("doc_id", "text", pieces.piece_ids("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"),
        "ids",
        pieces.piece_text("ids").eqNullSafe(F.col("text")).alias("restored"),
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document; counts of texts seen before come from the cache of this folder."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    cache = f"{texts.shared_root(spark)}/token-counts/{dataset_slug(source_dir)}"
    counted = token_counts.count_tokens(documents, cache)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The form of every document, and whether its n-grams look like those of documents labelled as good."""
    documents = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where("quality is not null")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    weights = quality.bucket_weights(documents, good)
    return documents.select("doc_id", quality.form("text").alias("form"), quality.score("text", weights).alias("score")).select(
        "doc_id",
        *[f"form.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")],
        (~F.col("form.base_failed") & (F.col("score") >= quality.LEAST_SCORE)).alias("kept"),
        "score",
    )


def embedding_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding projected on the leading components of all of them, each with variance 1."""
    return whitening.whiten(read_table(spark, source_dir, "embeddings"))


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with the error that the codes leave."""
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = vector_codes.encode(rows, ["vec_id", "label"])
    coded = texts.stored(coded, "codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return (
        coded.withColumnRenamed("label", "own").join(by_label, F.col("own").eqNullSafe(F.col("label")))
        .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))
    )
