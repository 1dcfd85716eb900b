"""Named corpus jobs over a folder of tables.

Each function takes the session and the folder that holds ``documents``,
``benchmark``, ``labels``, ``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stmtrecon.llm import (
    credentials,
    decontaminate,
    jaccard,
    licences,
    manifest,
    mixing,
    neighbours,
    quality,
    substrings,
    tokens,
    toxicity,
    urls,
    whitening,
)
from stmtrecon.llm.tables import read_table

#: Which pages to allow and block by their address.
URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]

#: Longest text, in tokens, that a training example may have.
TOKEN_LIMIT = 512


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = decontaminate.mark_items(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    kept = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, split into live ones and copied examples."""
    report = credentials.secret_report(read_table(spark, folder, "documents"))
    return report.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
        "spans",
        "n_live",
        "n_example",
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by a model that a fifth of the labels is kept from."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels, _fold(5) != 0)
    return quality.score_quality(docs, model).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"),
    )


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that a third of the labels is kept from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels, _fold(3) != 1)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
        "evidence",
        "cosines",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow, by address and by the company their hosts keep."""
    return urls.judge_pages(read_table(spark, folder, "pages"), URL_RULES)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads, how often and in which order."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of each document and how many it is linked to."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every twentieth embedding."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"))


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the manifest, a fifth of them with changed letters."""
    docs = read_table(spark, folder, "documents")
    folded = F.translate("text", ascii_uppercase, ascii_lowercase)
    return manifest.prove_rows(docs, {"text": F.when(_fold(5) == 0, folded).otherwise(F.col("text"))})


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """How many tokens each document has and whether that is over the limit.

    The tokenizer is ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` unless given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.prefix_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), file)
    n_tokens = tokens.tokens_of("prefix_tokens")
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
    )
