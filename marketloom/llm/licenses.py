"""License notice detection: retrieve candidate templates by MinHash LSH, then verify containment.

Each template is searched for in overlapping windows a few times its length. This gives a lower
bound on its Jaccard similarity to any window that contains it, which sets the number of LSH bands.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from marketloom.llm.columns import bind_once, with_struct_fields
from marketloom.llm.license_notices import LICENSE_NOTICES
from marketloom.llm.shingles import (
    minhash_signature,
    permutation_multipliers,
    shingle_hashes,
    sorted_unique,
    word_hashes,
)
from marketloom.llm.workers import prepare_workers

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# The index is serialized to every task, so its size is capped; exceeding the cap raises an error.
MAX_INDEX_ENTRIES = 2_000_000

_MATCHES_SCHEMA = (
    "array<struct<license string, start long, end long, containment double>>"
)
# A notice up to this multiple of its template's length is guaranteed to fit in one window.
_MAX_SPAN_RATIO = 1.25
_PREFILTER_BITS = 18


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    containment: float = 0.8,
    miss_rate: float = 1e-6,
    text: str = "text",
) -> DataFrame:
    """Scan each full text for license notices, adding ``matches`` and their distinct ``licenses``.

    ``notices`` maps each license to its templates, which need at least three words. Words are
    lowercased runs of letters and digits. A window matches if it contains at least the fraction
    ``containment`` of a template's three-word shingles; the LSH false negative rate for such a
    window is at most ``miss_rate``. Each match has ``license``, ``start`` and ``end`` (zero-based
    code point offsets, end exclusive) and its exact ``containment``. When matches overlap, the one
    with the highest count of matched minus missing shingles is kept; ties break by license name.

    Null or empty texts have no matches. Duplicate rows are preserved, empty input gives empty
    output, and other columns pass through unless an output column has the same name. No shuffle is
    required.
    """
    prepare_workers(docs.sparkSession)
    indexes = build_indexes(notices, containment, miss_rate)
    return_type = DataType.fromDDL(_MATCHES_SCHEMA)

    def scan_batch(texts: pa.Array) -> pa.Array:
        normalized = _normalize_texts(texts)
        matches = [
            _find_best_matches(words, indexes) for words in word_hashes(normalized)
        ]
        rows = [
            hits and _resolve_match_offsets(hits, normalized[i].as_py())
            for i, hits in enumerate(matches)
        ]
        return pa.array(rows, to_arrow_type(return_type))

    def build_result(matches: Column) -> Column:
        license_ids = sort_array(array_distinct(matches["license"]))
        return struct(license_ids.alias("licenses"), matches.alias("matches"))

    return with_struct_fields(
        docs,
        bind_once(
            arrow_udf(scan_batch, return_type)(make_valid_utf8(text)), build_result
        ),
    )


@dataclass(frozen=True)
class NoticeTemplate:
    """A notice's distinct shingles. A matching window must contain at least ``needed`` of them."""

    license: str
    shingles: np.ndarray
    needed: int


class _Match(NamedTuple):
    """A verified template match and its shingle span. Better matches sort first."""

    missing_less_found: int
    license: str
    width: int
    first: int
    containment: float


class BandIndex:
    """A MinHash LSH index of the templates that use a window size of ``2 * stride`` shingles."""

    def __init__(
        self, templates: Sequence[NoticeTemplate], stride: int, miss_rate: float
    ):
        self.templates, self.stride = templates, stride
        min_jaccard = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        self.bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(min_jaccard**ROWS_PER_BAND))
        )
        if sum(self.bands + len(t.shingles) for t in templates) > MAX_INDEX_ENTRIES:
            raise ValueError(
                "Too many or too repetitive templates for one scan; split the list"
            )
        self._multipliers = permutation_multipliers(self.bands * ROWS_PER_BAND)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._buckets: dict[int, list[int]] = defaultdict(list)
        for template_id, template in enumerate(templates):
            self._sieve[_prefilter_buckets(template.shingles)] = True
            for key in self._band_keys(template.shingles):
                self._buckets[key].append(template_id)
        self._fewest = min(template.needed for template in templates)

    def retrieve(self, window: np.ndarray) -> list[NoticeTemplate]:
        """Return the candidate templates that share at least one band key with the window."""
        shared_keys = self._buckets.keys() & self._band_keys(window)
        return [
            self.templates[i]
            for i in {i for key in shared_keys for i in self._buckets[key]}
        ]

    def matches(self, shingles: np.ndarray, buckets: np.ndarray) -> Iterator[_Match]:
        """Yield a match for each window and candidate template that pass the containment check."""
        for start in self._window_starts(buckets):
            window = shingles[start : start + 2 * self.stride]
            for template in self.retrieve(window):
                hit_idx = np.flatnonzero(np.isin(window, template.shingles))
                overlap = len(sorted_unique(window[hit_idx]))
                size = len(template.shingles)
                if overlap >= template.needed:
                    width = hit_idx[-1] - hit_idx[0]
                    first = start + hit_idx[0]
                    yield _Match(
                        size - 2 * overlap,
                        template.license,
                        width,
                        first,
                        overlap / size,
                    )

    def _window_starts(self, buckets: np.ndarray) -> Sequence[int]:
        """Return the start offsets of windows with enough prefilter hits to match a template."""
        hit_idx = np.flatnonzero(self._sieve[buckets])
        if len(hit_idx) < self._fewest:
            return ()
        stride_hits = np.append(np.bincount(hit_idx // self.stride), 0)
        return (
            np.flatnonzero(stride_hits[:-1] + stride_hits[1:] >= self._fewest)
            * self.stride
        )

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        return minhash_signature(shingles, self._multipliers).view(np.uint64).tolist()


def build_indexes(
    notices: Mapping[str, Sequence[str]], containment: float, miss_rate: float
) -> list[BandIndex]:
    """Build one index for each power-of-two window size that the templates require."""
    if not (0 < containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("Containment and miss rate must be shares above 0")
    by_stride = defaultdict(list)
    for license_id, notice_texts in notices.items():
        for words in word_hashes(_normalize_texts(pa.array(notice_texts, pa.string()))):
            if len(words) < SHINGLE_WORDS:
                raise ValueError(
                    f"A template of {license_id} has fewer than {SHINGLE_WORDS} words"
                )
            shingles = shingle_hashes(words, SHINGLE_WORDS)
            stride = 1 << (math.ceil(_MAX_SPAN_RATIO * len(shingles)) - 1).bit_length()
            unique_shingles = sorted_unique(shingles)
            min_overlap = math.ceil(round(containment * len(unique_shingles), 9))
            by_stride[stride].append(
                NoticeTemplate(license_id, unique_shingles, min_overlap)
            )
    return [
        BandIndex(templates, stride, miss_rate)
        for stride, templates in by_stride.items()
    ]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-word character with a space, preserving offsets."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]", " "))


def _prefilter_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _PREFILTER_BITS)).astype(np.intp)


def _find_best_matches(words: np.ndarray, indexes: Sequence[BandIndex]) -> list[_Match]:
    """Return a text's matches ordered by position, dropping any that overlap a better match."""
    shingles = shingle_hashes(words, SHINGLE_WORDS)
    buckets = _prefilter_buckets(shingles)
    covered = np.zeros(len(shingles), bool)
    selected = []
    for match in sorted(
        match for index in indexes for match in index.matches(shingles, buckets)
    ):
        span = covered[match.first : match.first + match.width + 1]
        if not span.any():
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _resolve_match_offsets(matches: Sequence[_Match], normalized: str) -> list[tuple]:
    """Convert matches to output rows, mapping shingle indices to code point offsets."""
    in_word = np.frombuffer(normalized.encode("utf-32-le"), "<u4") != ord(" ")
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    return [
        (
            m.license,
            starts[m.first],
            ends[m.first + m.width + SHINGLE_WORDS - 1],
            m.containment,
        )
        for m in matches
    ]
