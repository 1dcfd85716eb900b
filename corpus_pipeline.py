"""Turn raw documents into a training corpus.

Stages, in order: drop texts of bad quality; keep one text of each group of
near copies; cut out passages of benchmark items; mask live credentials; and
draw the sources in balance.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stmtrecon.llm import credentials, decontaminate, jaccard, mixing, quality
from stmtrecon.llm.tables import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier, fitted on all labels, rejects."""
    model = quality.fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group."""
    return jaccard.one_of_each(docs)


def cut_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of test items; drop documents that mostly consist of them."""
    return decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that are not copied examples."""
    return credentials.mask_secrets(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources so that no large one dominates."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_items),
    ("secret scans", mask_live_secrets),
    ("mixing sources to target weights", balance_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
