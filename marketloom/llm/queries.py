"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables.

Each query applies one operator to a whole table with the standard settings. Where the result can be
expressed in plain SQL, ``sql/NAME.sql`` is the reference query that the tests compare against.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from marketloom.llm import (
    bpe,
    language,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    search,
    url_filter,
)
from marketloom.sources.files import StoragePath
from marketloom.sources.workspace import create_small_dataframe

# Default URL rules as (verdict, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from ``data_dir``."""
    return spark.read.parquet(
        (StoragePath(spark, data_dir) / f"{name}.parquet").pattern
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that computes a query's expected result from the stored tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, threshold=0.85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(value.cast("double") * 256))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return search.search_top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that already occur earlier in the corpus from each document.

    Duplicate spans of one or two lines are also removed if they have more than 50 words.
    """
    documents = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_lines(
        documents.select("doc_id", "text"), passage_words=50
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their match positions."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    has_license = (size("licenses") > 0).alias("has_license")
    return scanned.select("doc_id", has_license, "licenses", "matches")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack pieces into sequences of at most 2,048 tokens, with a checksum of each piece's ids."""
    pieces = packing.tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    model = language.fit(documents.filter(~col("held_out")))
    return language.detect_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"))
    return bpe.decode(encoded).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits and result under the current policy."""
    metrics = quality.compute_quality_metrics(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    results = quality.apply_policy(metrics).withColumn(
        "base_failed", quality.BASE_POLICY.rejects()
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return results.select(
        *leading_columns, *results.drop("text", *leading_columns).columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule from :data:`URL_RULES` and verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    results = url_filter.apply_url_rules(
        pages, create_small_dataframe(spark, URL_RULES, url_filter.RULE_SCHEMA)
    )
    return results.select("page_id", "host", "path", "rule", "verdict")
