"""Incremental token counting that avoids re-encoding the full text after each edit.

Each document has a segment tree over its pre-tokens that stores character and token counts. An edit
locates the affected leaves by character offset, re-encodes only those leaves, and updates their
ancestors. The tree is returned as a column, so it can be stored with the text and reused later.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import BinaryType, LongType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from marketloom.llm.columns import with_struct_fields
from marketloom.llm.segments import SegmentEncoder, read_vocabulary, tokenizer_encoder
from marketloom.llm.workers import to_bytes_array, prepare_workers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_CHARS, _TOKENS = 0, 1
# A segment boundary depends on the preceding character and the two following characters.
_CONTEXT_SEGMENTS = 2
# Maximum number of segments an insertion may pack into one leaf before the tree is rebuilt.
_SEGMENTS_PER_LEAF = 4


def count_tokens(
    docs: DataFrame,
    edits: str | None = None,
    tree: str | None = None,
    tokenizer_path: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Count the tokens in each text, apply its edits, and update the count incrementally.

    ``edits`` names a column of ``array<struct<start, end, replacement>>``. Edits are applied in
    order, each replacing code points ``[start, end)`` in the result of the previous edits. ``tree``
    names the ``token_tree`` column from an earlier call with the same text and tokenizer. The tree
    is built from scratch if it is omitted, null, or its character count does not match the text.

    Returns the edited text with ``token_tree``, ``n_tokens``, ``n_tokens_before``, ``n_edits`` and
    ``n_encoded_chars`` (the characters encoded by this call). Other columns pass through unless an
    output column has the same name. A null text is treated as empty and stays null unless edited.
    Null edits and edits with a null ``start`` are skipped. Out-of-range offsets are clamped to the
    text, an ``end`` that is null or before ``start`` inserts, and a null replacement deletes. Long
    texts are not truncated, duplicate rows are preserved, and empty input yields empty output.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_definition = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER_FILE)
    result_schema = StructType().add(text, StringType()).add("token_tree", BinaryType())
    for field_name in ("n_tokens", "n_tokens_before", "n_edits", "n_encoded_chars"):
        result_schema.add(field_name, LongType())

    def count_batch(texts: pa.Array, edit_lists: pa.Array, trees: pa.Array) -> pa.Array:
        encoder = tokenizer_encoder(tokenizer_definition)
        documents = _open(texts, trees, encoder)
        initial_counts = [document.tree.total(_TOKENS) for document in documents]
        _apply_edits(documents, edit_lists.to_pylist(), encoder)
        rows = [
            (
                None if is_null and not doc.edits else doc.text,
                doc.tree.sums.tobytes(),
                doc.tree.total(_TOKENS),
                count,
                doc.edits,
                doc.encoded_chars,
            )
            for doc, count, is_null in zip(
                documents, initial_counts, texts.is_null().tolist(), strict=True
            )
        ]
        return pa.array(rows, to_arrow_type(result_schema))

    valid_edits = (
        F.filter(edits, lambda edit: edit["start"].isNotNull()) if edits else lit(None)
    )
    stored_tree = col(tree) if tree else lit(None).cast("binary")
    return with_struct_fields(
        docs, arrow_udf(count_batch, result_schema)(text, valid_edits, stored_tree)
    )


class TokenTree:
    """Segment tree where node ``i`` sums the character and token counts of ``2i`` and ``2i+1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def over(cls, sizes: np.ndarray) -> "TokenTree":
        """Build a tree with one leaf per (character count, token count) row of ``sizes``."""
        tree = cls(np.zeros((2 << max(len(sizes) - 1, 0).bit_length(), 2), "<i4"))
        tree._assign(0, sizes)
        return tree

    def total(self, metric: int) -> int:
        """Return the total character count (``_CHARS``) or token count (``_TOKENS``)."""
        return self.sums.item(1, metric)

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``offset`` (clamped to range)."""
        offset = max(min(offset, self.total(_CHARS) - 1), 0)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            left_chars = self.sums.item(node, _CHARS)
            if offset >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node - self.width, start, start + self.sums.item(node, _CHARS)

    def replace(
        self, first_leaf: int, last_leaf: int, sizes: np.ndarray
    ) -> "TokenTree":
        """Replace an inclusive leaf range with new segments; return the updated or rebuilt tree."""
        num_leaves = last_leaf - first_leaf + 1
        if len(sizes) > _SEGMENTS_PER_LEAF * num_leaves:
            leaves = self.sums[self.width :]
            leaves = np.concatenate(
                [leaves[:first_leaf], sizes, leaves[last_leaf + 1 :]]
            )
            return self.over(leaves[leaves[:, _CHARS] > 0])
        leaf_sizes = np.zeros((num_leaves, 2), sizes.dtype)
        np.add.at(
            leaf_sizes, np.arange(len(sizes)) * num_leaves // max(len(sizes), 1), sizes
        )
        self._assign(first_leaf, leaf_sizes)
        return self

    def _assign(self, first_leaf: int, sizes: np.ndarray) -> None:
        sums = self.sums
        low = self.width + first_leaf
        high = self.width + first_leaf + len(sizes)
        sums[low:high] = sizes
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            sums[low:high] = (
                sums[2 * low : 2 * high : 2] + sums[2 * low + 1 : 2 * high : 2]
            )


class _DocumentState:
    """A document's text and token tree, with counters for applied edits and encoded characters."""

    def __init__(self, text: str, stored_tree: bytes):
        self.text = text
        self.tree = TokenTree(
            np.frombuffer(stored_tree or bytes(16), "<i4").reshape(-1, 2).copy()
        )
        self.edits = self.encoded_chars = 0

    def splice(self, edit: dict) -> tuple[int, int, str]:
        """Apply an edit and return the first and last leaf to re-encode, plus their new text."""
        start = min(max(edit["start"], 0), len(self.text))
        end = min(max(edit["end"] or 0, start), len(self.text))
        first_leaf, left, _ = self.tree.locate(start - _CONTEXT_SEGMENTS)
        last_leaf, _, right = self.tree.locate(end)
        region = (
            self.text[left:start] + (edit["replacement"] or "") + self.text[end:right]
        )
        self.text = self.text[:left] + region + self.text[right:]
        self.edits += 1
        self.encoded_chars += len(region)
        return first_leaf, last_leaf, region


def _open(
    texts: pa.Array, trees: pa.Array, encoder: SegmentEncoder
) -> list[_DocumentState]:
    """Load each document's state, rebuilding trees that are missing or of the wrong length."""
    documents = [
        _DocumentState(text.decode(errors="replace"), tree)
        for text, tree in zip(to_bytes_array(texts), to_bytes_array(trees), strict=True)
    ]
    stale_docs = [doc for doc in documents if doc.tree.total(_CHARS) != len(doc.text)]
    for doc, sizes in zip(
        stale_docs,
        _compute_segment_sizes([doc.text for doc in stale_docs], encoder),
        strict=True,
    ):
        doc.tree, doc.encoded_chars = TokenTree.over(sizes), len(doc.text)
    return documents


def _apply_edits(
    documents: list[_DocumentState], edit_lists: list, encoder: SegmentEncoder
) -> None:
    """Apply edits in rounds of one per document, batch-encoding each round's changed regions."""
    pending = [
        (doc, edits or []) for doc, edits in zip(documents, edit_lists, strict=True)
    ]
    while pending := [(doc, edits) for doc, edits in pending if doc.edits < len(edits)]:
        changes = [(doc, *doc.splice(edits[doc.edits])) for doc, edits in pending]
        segment_sizes = _compute_segment_sizes(
            [region for *_, region in changes], encoder
        )
        for (doc, first_leaf, last_leaf, _), sizes in zip(
            changes, segment_sizes, strict=True
        ):
            doc.tree = doc.tree.replace(first_leaf, last_leaf, sizes)


def _compute_segment_sizes(
    texts: Sequence[str], encoder: SegmentEncoder
) -> list[np.ndarray]:
    return encoder.encode(pa.array(texts, pa.large_string())).segment_sizes()
