"""From raw documents to packed token ids, in five stages.

Each stage takes the documents that the one before it kept (doc_id, text,
lang, source, n_chars and any further columns) and returns documents again;
the last one returns rows of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, language, mixing, near_duplicates, packing, token_counts
from salesmart.llm.queries import vocabulary
from salesmart.session import new_run_dir, shared_dir

#: The tokenizer file that texts are packed with, and domains measured by.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Score from which a language is taken to fit a text, and characters from which a text is long enough to tell.
CLEARLY, TELLING = 0.05, 50

#: Ids on several rows, or null, that are still broadcast (about 16 MB).
MANY = 1_000_000


def _carried(documents: DataFrame) -> DataFrame:
    """text, and all other columns in a struct, where no added column can clash with them."""
    return documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"), "text")


def _restored(carried: DataFrame, columns: list[str]) -> DataFrame:
    return carried.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in columns])


def identify_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no learned language, and name the language of those without one.

    A null text and one without a letter go, and so does one of ``TELLING``
    characters or more that no language parses into clearly fewer phrases than
    another. Shorter texts can't tell and stay.
    """
    model = language.train(documents)
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_carried(documents), model).filter(F.col("lang_pred") != language.UNKNOWN)
    found = found.filter((F.col("score") >= CLEARLY) | (F.length("text") < TELLING))
    if "lang" in documents.columns:
        found = found.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")))
    return _restored(found, documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id, and one of repeated rows.

    Rows whose id is null or stands on several rows are told apart by a hash of
    id and text, larger than usual ids, so that a text goes only where another stays for it.
    """
    shared_dir(spark)
    keyed = _carried(documents).withColumn("key", F.col("row.doc_id"))
    shared = documents.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.struct("doc_id").alias("id"), F.lit(True).alias("shared")).checkpoint()
    repeated = shared.count()
    if repeated:
        shared = F.broadcast(shared) if repeated < MANY else shared
        own = F.xxhash64("key", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
        keyed = keyed.withColumn("id", F.struct("row.doc_id")).join(shared, "id", "left").withColumn("key", F.when(F.col("shared"), own).otherwise(F.col("key")))
    copies = near_duplicates.find_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).filter(~F.col("kept"))
    left = keyed.join(copies.select(F.col("doc_id").alias("key")).hint("shuffle_hash"), "key", "left_anti")
    return _restored(left.dropDuplicates(["key"]) if repeated else left, documents.columns)


def remove_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; a text that was nothing else goes."""
    found = decontamination.find_passages(_carried(documents), spark.read.parquet(f"{folder}/benchmark.parquet"))
    cut = found.withColumn("text", decontamination.without_passages(F.col("text"), F.col("hit_cuts")))
    cut = cut.filter((F.size("hit_spans") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]"))
    if "n_chars" in documents.columns:
        sizes = F.when(F.size("hit_spans") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
        cut = cut.withColumn("row", F.col("row").withField("n_chars", sizes))
    return _restored(cut, documents.columns)


def mix_domains(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small language domains, so that a domain's tokens follow its share to the power 0.7; none is dropped."""
    labelled = documents.select("doc_id", "text", F.col("lang").alias("domain"))
    found = mixing.memberships(_carried(documents), mixing.train(labelled))
    # only the fit needs the tokens; the rates follow from the shares
    rate = mixing.fitted_rate(token_counts.count_tokens(found.drop("row"), vocabulary(VOCABULARY)), least=1.0, size="n_tokens")
    used = mixing.draw(found.withColumn("rate", rate), F.col("row.doc_id"))
    return _restored(used, documents.columns)


def pack_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Rows of 2,048 token ids."""
    return packing.pack(documents, vocabulary(VOCABULARY))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("mixing to target weights", mix_domains),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written as Parquet for the next."""
    out = new_run_dir(spark, "corpus")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{out}/{k}")
        documents = spark.read.parquet(f"{out}/{k}")
    return documents
