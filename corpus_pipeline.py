"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema, preserving nulls and extra columns regardless of their
names. No stage truncates its input texts, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from marketloom.llm import language, line_dedup, near_duplicates, packing, quality
from marketloom.llm.columns import WORD_PATTERN
from marketloom.llm.queries import read_table
from marketloom.sources.workspace import run_stages

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE_THRESHOLD = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current quality policy.

    Null or blank texts are dropped as too short. Duplicate rows are all kept or all dropped.
    """
    return (
        quality.apply_policy(quality.compute_quality_metrics(_nest_source_row(docs)))
        .filter("kept")
        .select("row.*")
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are confidently classified as one of the labelled languages.

    Texts that are null or contain no letters are dropped. Duplicate rows are all kept or all
    dropped. If there are no labelled texts to train on, the input is returned unchanged.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    predictions = language.detect_language(_nest_source_row(docs), model)
    is_known_language = col("lang_pred") != language.UNDETERMINED_LANGUAGE
    return predictions.filter(
        is_known_language & (col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated three-line windows, update ``n_chars`` and drop documents left blank.

    Texts with nothing to remove, including null or blank ones, are unchanged. Duplicate rows count
    as one document and get the same result. Shorter passages are kept on purpose: removing single
    lines from near-duplicates would stop the next stage from detecting and dropping them.
    """
    deduplicated = line_dedup.remove_repeated_lines(_nest_source_row(docs))
    is_unchanged = col("n_removed_lines") == 0
    retained = deduplicated.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return retained.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Duplicate rows are kept once. A row with no words or a null id never matches another row.
    """
    return near_duplicates.drop_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece, with its token ids, to a training sequence.

    A null or empty text yields only the end token. Every row is packed, including duplicates.
    """
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next stage to read.

    A stage's tables are deleted from shared storage as soon as the next stage has been written.
    """
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_stages(read_table(spark, sf_dir, "documents"), stages)


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the source row in ``row`` so new columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
