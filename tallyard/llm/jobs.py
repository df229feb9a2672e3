"""Jobs that run each operator on a whole corpus directory and return a compact, auditable result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyard.llm.decontamination import find_contamination
from tallyard.llm.extraction import extract_main_text
from tallyard.llm.language import LanguageNetwork, identify_languages
from tallyard.llm.packing import pack_pieces
from tallyard.llm.pii import PII_KINDS, find_pii
from tallyard.llm.quality import QualityModel, score_quality
from tallyard.llm.simhash import find_near_duplicate_groups
from tallyard.llm.substrings import remove_repeated_passages
from tallyard.llm.tables import read_table, read_texts
from tallyard.llm.tokens import tokenize_into_pieces
from tallyard.runtime import repartition_small_scan

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, and return a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_texts(spark, data_dir), min_words=13
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained with one of four folds held out."""
    is_held_out = _assign_fold(4) == 2
    network = LanguageNetwork.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = identify_languages(read_texts(spark, data_dir), network)
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes over 4-word shingles are within a Hamming distance of 4."""
    groups_df = find_near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word passages shared with the benchmark, and the items matched."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_texts(spark, data_dir), benchmark_df, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack the pieces into sequences of 1,024 tokens."""
    return build_packing_manifest(read_texts(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's packed position and token ID checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with the labels of one of three folds held out."""
    docs_df = read_texts(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    model = QualityModel.fit(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a hash of the unobfuscated spans."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    plain_spans = F.filter("pii_spans", lambda span: span["plain"])
    counts = [
        size(plain_spans) - size(array_remove(plain_spans["kind"], kind))
        for kind in PII_KINDS
    ]
    return find_pii(read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            count.cast("long").alias(f"n_{kind}")
            for kind, count in zip(PII_KINDS, counts)
        ],
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using the template inferred for its host."""
    extracted_df = extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
