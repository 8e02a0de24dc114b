"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

:func:`tokenize_into_pieces` tokenises and splits documents, :func:`pack_pieces` assigns each piece
a sequence and offset, and :func:`build_sequences` concatenates each sequence's token ids. Packing
tasks receive only the lengths, never the token ids.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from marketloom.llm.columns import unique_column_name
from marketloom.llm.segments import ID_BYTES, read_vocabulary, tokenizer_encoder
from marketloom.llm.workers import split_at_offsets, prepare_workers
from marketloom.sources.workspace import materialize

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
DEFAULT_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    Returns the id column, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 values); other columns are ignored. When a text is
    split, only its first piece can be shorter than ``capacity``. A null or empty text yields one
    piece containing ``eos_token_id``. Rows with a null or duplicate id are processed normally, and
    empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_json = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER_FILE)
    schema = StructType([docs.schema[id_column], *DataType.fromDDL(_PIECE_SCHEMA)])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = tokenizer_encoder(tokenizer_json).encode(batch[1])
            bounds = encoded.text_id_bounds
            token_ids = np.insert(encoded.ids, bounds[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            n_full_pieces, remainder = np.divmod(np.diff(bounds), capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_full_pieces + 1)
            piece_idx = np.arange(len(doc_idx)) - doc_idx.searchsorted(doc_idx)
            end = remainder[doc_idx] + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            piece_bytes = split_at_offsets(
                token_ids, np.append(0, length.cumsum()) * ID_BYTES
            ).cast(pa.binary())
            columns = [
                batch[0].take(doc_idx),
                piece_idx.astype(np.int32),
                end - length,
                length,
                piece_bytes,
            ]
            yield pa.record_batch(columns, names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    pieces_per_task: int = 30_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that no sequence's ``length`` sum exceeds ``capacity``.

    Pieces are hash-partitioned into groups of about ``pieces_per_task``, regardless of source or
    content, and each group is packed by :func:`pack_sum_of_squares`. Offsets are contiguous from 0.

    Every row, including duplicates, is assigned exactly once, and ties are broken by stored order.
    Rows whose length is null, below 1 or above ``capacity`` get a null ``sequence_id`` and
    ``offset``. Empty input returns no rows. Other columns are preserved unless an output column
    has the same name.
    """
    prepare_workers(pieces.sparkSession)
    row_id_column = unique_column_name(pieces, "row")
    # Materialize so that row ids are stable after executor loss and tokenisation runs only once.
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_column, monotonically_increasing_id()
        )
    )
    lengths = indexed_pieces.select(
        col(row_id_column).alias("row"), col("length").cast("long")
    )
    lengths = lengths.filter(col("length").between(1, capacity))
    n_groups = math.ceil(max(lengths.count(), 1) / pieces_per_task)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row", "ascending")])
        bin_ids, offsets = pack_sum_of_squares(group["length"].to_numpy(), capacity)
        sequence_ids = group["row"].take(bin_ids)
        return pa.table(
            {
                row_id_column: group["row"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = (
        lengths.withColumn("group", pmod(xxhash64("row"), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            pack_group, f"{row_id_column} long, sequence_id long, offset long"
        )
    )
    # Use a shuffle hash join, built on the assignments, to avoid sorting the pieces.
    return indexed_pieces.join(
        assignments.hint("shuffle_hash"), row_id_column, "left"
    ).drop(row_id_column)


def build_sequences(packed_pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, ``documents`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", id_column, "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            "length",
            col("parts")[id_column].alias("documents"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order and return each item's bin id and offset within that bin.

    A bin's id is the index of its first item. With ``n[g]`` the number of open bins whose gap
    (remaining capacity) is ``g``, each item goes into the bin that minimises the sum of all
    ``n[g] ** 2``, with ties broken by best fit. This keeps a few bins open at many different gap
    sizes, which favours exact fits. A new bin is opened only if the item fits in no existing one.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for item_idx, length in enumerate(lengths.tolist()):
        gaps = length + np.flatnonzero(gap_counts[length:])
        if len(gaps):
            # Placing the item moves one bin from gap g to gap g - length, or closes it if full.
            cost_delta = (2 * gap_counts[gaps - length] + (gaps > length)) - (
                2 * gap_counts[gaps] - 1
            )
            gap = gaps.item(cost_delta.argmin())
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap, bin_id = capacity, item_idx
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
    return bin_ids, offsets
