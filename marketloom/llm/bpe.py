"""Byte-level BPE encoding and decoding using a rank file.

Both are narrow transformations and need no shuffle. Within a batch only distinct pre-tokens are
merged, each in ``O(n log n)``, so one very long run of letters does not stall a task.
"""

import base64
from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from marketloom.llm.segments import SPLIT_PATTERN, SegmentEncoder, read_vocabulary
from marketloom.llm.workers import prepare_workers

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_NO_MERGE_RANK = 1 << 62


def encode(
    docs: DataFrame, ranks_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, without special tokens.

    The rank file has one base64 token and its rank per line. Null or empty texts yield no ids, long
    texts are not truncated, and rank ties merge the leftmost pair first. Duplicate rows and other
    columns are preserved, but an existing ``ids`` is overwritten. Empty input gives empty output.
    """
    prepare_workers(docs.sparkSession)
    rank_file = read_vocabulary(ranks_path, DEFAULT_RANKS_FILE)

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = _get_encoder(rank_file).encode(texts)
        return pa.ListArray.from_arrays(
            encoded.text_id_bounds, encoded.ids.view("int32")
        )

    return docs.withColumn("ids", arrow_udf(encode_batch, "array<int>")(text_col))


def decode(
    df: DataFrame, ranks_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes of the ids; a partial text may not be valid UTF-8.

    An empty array decodes to empty bytes. A null array, or one with a null or unknown id, decodes
    to null. Rows and other columns are handled as in :func:`encode`.
    """
    prepare_workers(df.sparkSession)
    rank_file = read_vocabulary(ranks_path, DEFAULT_RANKS_FILE)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        tokens = _tokens_by_rank(rank_file)
        flat_ids = id_lists.values
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        token_lists = pa.ListArray.from_arrays(
            id_lists.offsets, tokens.take(pc.if_else(in_range, flat_ids, None))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    return df.withColumn("decoded", arrow_udf(decode_batch, "binary")(ids_col))


def merge(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token by repeatedly merging its lowest-ranked adjacent pair.

    Leaf ``i`` of a segment tree holds ``rank * num_leaves + i`` for the pair starting at byte
    ``i``, and each internal node the minimum of its children, so the root is the leftmost
    lowest-ranked pair. A merge updates three leaves: those of the pair's left and right tokens, and
    that of the preceding token.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    num_leaves = 1 << (size - 1).bit_length()
    tree = [_NO_MERGE_RANK] * (2 * num_leaves)
    prev_start = list(range(-1, size))
    next_start = list(range(1, size + 2))

    def update_leaf(start: int, rank: int | None) -> None:
        node = num_leaves + start
        min_key = _NO_MERGE_RANK if rank is None else rank * num_leaves + start
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    for start in range(size - 1):
        update_leaf(start, get_rank(piece[start : start + 2]))
    while tree[1] != _NO_MERGE_RANK:
        start = tree[1] % num_leaves
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        update_leaf(right_start, None)
        if start:
            update_leaf(prev_start[start], get_rank(piece[prev_start[start] : end]))
        update_leaf(
            start, get_rank(piece[start : next_start[end]]) if end < size else None
        )

    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return token_ids


def parse_ranks(rank_file: str) -> dict[bytes, int]:
    """Parse the contents of a rank file into a mapping from token bytes to rank."""
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@lru_cache(maxsize=1)
def _get_encoder(rank_file: str) -> SegmentEncoder:
    ranks = parse_ranks(rank_file)
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    return SegmentEncoder(
        lambda segment: [
            rank
            for piece in pretokenize(segment)
            for rank in merge(piece.encode(), ranks)
        ],
        remembered=400_000,
    )


@lru_cache(maxsize=1)
def _tokens_by_rank(rank_file: str) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
