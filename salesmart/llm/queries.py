"""Text-collection operators applied to the whole tables of a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import collocations, decontamination, embedding_links, language, main_text, mixing, near_duplicates, packing, personal_data, quality, token_counts, toxicity
from salesmart.llm.columns import held_out
from salesmart.llm.vocabulary import Vocabulary
from salesmart.session import shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents")
    found = language.identify(documents.select("doc_id", "text"), language.train(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def vocabulary(name: str) -> Vocabulary:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return packing.pack(_table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 4,096."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = quality.score(documents, quality.train(documents, _table(spark, folder, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that small language domains gain weight; (share of tokens) ^ 0.7 is the target."""
    shared_dir(spark)
    documents = _table(spark, folder, "documents")
    model = mixing.train(documents.select("doc_id", "text", F.col("lang").alias("domain")))
    found = token_counts.count_tokens(mixing.memberships(documents.select("doc_id", "text"), model), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return mixing.fit_rates(found.drop("text", "n_bytes", "over_limit").checkpoint(), size="n_tokens")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and a digest of those items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, _table(spark, folder, "benchmark"))
    hits = F.aggregate("hit_spans", F.lit(0), lambda total, x: x - total).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal or share at least 0.8 of their five-word shingles."""
    return near_duplicates.find_duplicates(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding to others with a cosine of at least 0.9, and the groups they form."""
    return embedding_links.find_links(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_pages(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the patterns find, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = F.col("base")
    return found.select(
        "doc_id",
        *[F.size(personal_data.of_kind(base, k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(personal_data.as_text(base), 256).alias("base_sha256"),
        personal_data.as_text(personal_data.all_spans(base, F.col("learned"))).alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = toxicity.score(documents, toxicity.train(documents, _table(spark, folder, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(_table(spark, folder, "documents").select("lang", "text"))
