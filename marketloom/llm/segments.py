"""Split texts at pre-token boundaries so that each distinct segment is encoded only once.

A *segment* is a sequence of whole pre-tokens, almost always a single one in prose. A boundary is
placed only where the three surrounding characters guarantee that :data:`SPLIT_PATTERN` starts a new
match, regardless of the rest of the text. A text's token ids are therefore the concatenation of its
segments' token ids.
"""

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketloom.llm.workers import split_at_offsets, to_bytes_array, flatten_to_bytes

# The pre-tokenisation regex used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4

_MAX_CACHED_SEGMENT_BYTES = 48

_IS_SPACE = bytes(value in b" \t\n\r" for value in range(256))
_IS_LETTER = bytes(bytes([value]).isalpha() for value in range(256))
# Bytes that start a character which cannot be whitespace; Unicode spaces start with C2 or E1-E3.
_IS_NON_SPACE = bytes(
    value > 0x20 and value not in b"\xc2\xe1\xe2\xe3" for value in range(256)
)

# A word in Latin letters is a single pre-token in every Unicode version.
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 upward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


@dataclass(frozen=True)
class EncodedTexts:
    """Token ids for a batch of texts. Each ``*_bounds`` array holds n + 1 offsets for n items."""

    data: np.ndarray
    ids: np.ndarray
    byte_bounds: np.ndarray
    id_bounds: np.ndarray
    segment_bounds: np.ndarray

    @property
    def text_id_bounds(self) -> np.ndarray:
        """The start offset of each text in ``ids``, followed by the final end offset."""
        return self.id_bounds[self.segment_bounds]

    def segment_sizes(self) -> list[np.ndarray]:
        """Return one array per text, with each segment's code point count and token count."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        char_bounds = self.byte_bounds - np.searchsorted(
            continuation_offsets, self.byte_bounds
        )
        sizes = np.column_stack([np.diff(char_bounds), np.diff(self.id_bounds)])
        return np.split(sizes, self.segment_bounds[1:])[:-1]


class SegmentEncoder:
    """Encodes batches of texts, with an LRU cache of up to ``remembered`` short segments."""

    def __init__(self, encode_segment: Callable[[str], Iterable[int]], remembered: int):
        def encode_to_bytes(segment: bytes) -> bytes:
            return array(
                "I", encode_segment(segment.decode(errors="replace"))
            ).tobytes()

        self._fresh = encode_to_bytes
        self._remembered = lru_cache(remembered)(encode_to_bytes)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode a batch of complete texts, treating nulls as empty strings."""
        data, offsets = flatten_to_bytes(texts)
        bounds = _find_segment_bounds(data, offsets)
        segments = split_at_offsets(data, bounds).dictionary_encode()
        distinct_encodings = [
            (
                self._remembered(segment)
                if len(segment) <= _MAX_CACHED_SEGMENT_BYTES
                else self._fresh(segment)
            )
            for segment in to_bytes_array(segments.dictionary)
        ]
        ids, id_offsets = flatten_to_bytes(
            pa.array(distinct_encodings, pa.large_binary()).take(segments.indices)
        )
        return EncodedTexts(
            data,
            ids.view(np.uint32),
            bounds,
            id_offsets // ID_BYTES,
            bounds.searchsorted(offsets),
        )


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``.

    The file is only needed on the driver; its contents are shipped to executors with the job.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {default_name}, or name its folder in TOKENIZER_DIR"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        encoding="utf-8"
    )


@lru_cache(maxsize=1)
def tokenizer_encoder(definition: str) -> SegmentEncoder:
    """Build an encoder from the JSON definition of a byte-level ``tokenizers`` model.

    Special token strings that appear in the input are encoded as ordinary text.
    """
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not is_plain_byte_level
        or tokenizer.normalizer is not None
        or not all(token.special for token in added_tokens)
    ):
        raise ValueError(
            "The tokenizer must be byte-level, without normaliser or added words"
        )

    def encode_segment(segment: str) -> list[int]:
        if _LATIN_WORD_PATTERN.fullmatch(segment):
            pre_tokens = [
                codecs.charmap_decode(segment.encode(), "strict", _BYTE_TO_UNICODE)
            ]
        else:
            pre_tokens = pre_tokenizer.pre_tokenize_str(segment)
        return [
            token.id
            for pre_token, _ in pre_tokens
            for token in model.tokenize(pre_token)
        ]

    return SegmentEncoder(encode_segment, remembered=250_000)


def _find_segment_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each segment, followed by the final end offset."""
    raw_bytes = data.tobytes()
    is_space, is_letter, is_non_space = (
        np.frombuffer(raw_bytes.translate(table), bool)
        for table in (_IS_SPACE, _IS_LETTER, _IS_NON_SPACE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    # The last whitespace character before a non-space character always starts a new match.
    is_boundary[:-2] = is_space[:-1] & is_non_space[1:]
    is_boundary[offsets - 1] = False
    # A match that contains a letter always ends with a letter.
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
