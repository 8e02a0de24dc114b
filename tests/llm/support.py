"""Sample texts and helpers shared by the corpus tests. All texts are synthetic."""

import base64
import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marketloom.llm.queries import get_reference_sql
from marketloom.llm.segments import SPLIT_PATTERN
from marketloom.sources.workspace import create_small_dataframe
from tests.support import assert_rows_equal, get_dataset_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "word",
    "  leading and trailing  ",
    "it's we'll I'M 'tis '' 's",
    "no\u00a0break \u2003 \u3000wide\u0085next \x1c\x1f",
    "one\r\ntwo\n\n\n three \n",
    "İstanbul ß ÀÉ e\u0301 中文没有空格 📦📦 \0",
    "12345 3.14 1,000 ½ ٣",
    "<|endoftext|> #$% a|b",
]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def random_words(seed: int, num_words: int) -> str:
    """Generate random words in which repeated n-grams are unlikely."""
    rng = random.Random(seed)
    letter_lists = (
        rng.choices("etaoinshrdlu", k=rng.randint(2, 7)) for _ in range(num_words)
    )
    return " ".join(map("".join, letter_lists))


def random_chars(seed: int, length: int) -> str:
    """Generate random characters from every character class in the tokenizer's split pattern."""
    return "".join(
        random.Random(seed).choices("aaest  \n\r\t'.-19é中📦\u00a0\u2003«—", k=length)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )


def read_stored_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        Path(get_dataset_dir(scale)) / f"{table_name}.parquet"
    ).to_pylist()


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result's leading columns match the named reference SQL in schema and rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").to_view(table)
        expected = connection.sql(get_reference_sql(name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes[: len(expected_types)] == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_rows_equal(
            result.select(expected.columns), expected.fetchall(), tolerance=0
        )


def vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def rank_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    entries = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None) -> list[int]:
    """Return the token IDs from the ``tokenizers`` library for the whole, unsegmented text."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
