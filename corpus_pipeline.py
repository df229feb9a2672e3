"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables,
and consumes the full output of the previous stage. Every stage except the last returns the `documents`
columns and passes extra columns through unchanged. All stages process texts without truncation and
handle empty tables and nulls in any column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.jobs import build_packing_manifest
from tallyard.llm.language import LanguageNetwork, filter_by_language_score
from tallyard.llm.pii import mask_pii
from tallyard.llm.simhash import drop_near_duplicates
from tallyard.llm.tables import read_table
from tallyard.runtime import repartition_small_scan, stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the `lang` labels.

    Null texts and texts with no letters are dropped. Documents with a null `lang` are scored like any other.
    If no document has a `lang`, there is no training data, and every text containing a letter is kept.
    """
    return filter_by_language_score(
        repartition_small_scan(docs), LanguageNetwork.fit(docs), min_score=0.5
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share 10 consecutive words with a benchmark item. Null texts are kept."""
    return drop_contaminated(
        repartition_small_scan(docs),
        read_table(spark, sf_dir, "benchmark"),
        window_words=10,
    )


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    return mask_pii(repartition_small_scan(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. A null text yields only an EOS token."""
    return build_packing_manifest(repartition_small_scan(docs))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
