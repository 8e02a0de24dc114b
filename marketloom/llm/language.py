"""Language identification using string kernels and kernel ridge regression.

Texts are compared with a binary blended spectrum kernel: the number of distinct 1- to 5-byte
n-grams they share, normalized so that self-similarity is 1. The Nystroem approximation restricts
the regression to the span of a few landmark texts, with a one-vs-rest output for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    collect_list,
    get,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from marketloom.llm.columns import with_struct_fields
from marketloom.llm.workers import to_bytes_array, prepare_workers, iter_slices
from marketloom.sources.workspace import materialize

UNDETERMINED_LANGUAGE = "und"

_MAX_NGRAM_LENGTH = 5
_HASH_BITS = 18
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
_MAX_BATCH_TEXTS = 32
_MAX_BATCH_BYTES = 1 << 16
_NUM_FIT_TASKS = 8
# Maps regression outputs near +1 and -1 to softmax scores near 1 and 0.
_SOFTMAX_SCALE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one weight per n-gram hash bucket and language.

    The outputs for a text are its landmark kernel values times the fitted coefficients. Because the
    kernel is an inner product of feature vectors, ``weights`` can store the precomputed product of
    the landmark features and the coefficients.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for a batch of texts."""
        labels = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)
        label_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_idx = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if self.languages:
            for rows, buckets, features in iter_feature_batches(texts.take(valid_idx)):
                logits = (features @ self.weights[buckets]).astype(float)
                exp_logits = np.exp(
                    _SOFTMAX_SCALE * (logits - logits.max(axis=1, keepdims=True))
                )
                label_idx[valid_idx[rows]] = logits.argmax(axis=1)
                scores[valid_idx[rows]] = 1 / exp_logits.sum(axis=1)
        columns = {
            "lang_pred": pa.array(labels[label_idx], pa.string()),
            "score": scores.round(4),
        }
        return pa.record_batch(columns).to_struct_array()


def fit(
    docs: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a classifier for the languages in ``label`` on a bounded sample of full texts.

    For each language, the ``texts_per_language`` distinct texts with the lowest hashes are sampled,
    so duplicates count once and row order does not matter. The ``landmarks`` are split evenly among
    the languages, and there must be at least one per language. Rows with a null label or without
    letters are excluded. If no rows remain, the model has no languages.
    """
    prepare_workers(docs.sparkSession)
    sample_key = shiftrightunsigned(xxhash64(text), 11) / 2**53
    labelled = docs.select(label, text, sample_key).toDF("lang", "text", "draw")
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = dict(
        labelled.groupBy("lang").agg(approx_count_distinct("draw")).take(landmarks + 1)
    )
    if len(counts) > landmarks:
        raise ValueError(f"There are more languages than the {landmarks} landmarks")
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((_NUM_HASH_BUCKETS, 0), np.float32))

    # Sample keys are uniform on [0, 1), so oversampling by fraction retains the lowest ones while
    # the rest of the corpus is filtered out before the shuffle.
    fractions = [
        (1.5 * texts_per_language + 50) / counts[language] for language in languages
    ]
    language_idx = array_position(lit(list(languages)), col("lang")).cast("int") - 1
    indexed = labelled.select(
        language_idx.alias("language"), make_valid_utf8("text").alias("text"), "draw"
    )
    oversampled = materialize(_sample_by_language(indexed, fractions).distinct())
    sorted_keys = sorted(
        oversampled.groupBy("language").agg(sort_array(collect_list("draw"))).collect()
    )

    def sample_bottom_k(k: int) -> DataFrame:
        return _sample_by_language(
            oversampled, [keys[:k][-1] for _, keys in sorted_keys]
        )

    basis = _build_landmarks(
        sample_bottom_k(min(landmarks // len(languages), texts_per_language))
    )
    coefficients = _solve_kernel_ridge(
        sample_bottom_k(texts_per_language), basis, len(languages), ridge
    )
    weights = [
        basis.features(chunk) @ coefficients
        for chunk in iter_slices(_NUM_HASH_BUCKETS, 8192)
    ]
    return LanguageModel(languages, np.vstack(weights).astype(np.float32))


def detect_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred``, with a ``score`` from 0 to 1.

    The score is the softmax probability of the predicted language; ties are broken by name. The
    result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Duplicate rows are preserved, empty input gives empty output, and other columns pass
    through unless an output column has the same name.
    """
    prepare_workers(docs.sparkSession)

    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    utf8_text = make_valid_utf8(text)
    return with_struct_fields(
        docs, arrow_udf(predict, "lang_pred string, score double")(utf8_text)
    )


def iter_feature_batches(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, active hash buckets and L2-normalized binary features of each batch."""
    for rows in iter_slices(len(texts), _MAX_BATCH_TEXTS):
        presence = _hash_ngrams(texts[rows])
        buckets = np.flatnonzero(presence.any(axis=0))
        features = presence.take(buckets, axis=1).astype(np.float32)
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        yield rows, buckets, features


def _sample_by_language(texts: DataFrame, cutoffs: list[float]) -> DataFrame:
    """Keep the rows whose sample key (``draw``) is at most the cutoff for their ``language``."""
    return texts.filter(col("draw") <= get(lit(cutoffs), "language"))


def _hash_ngrams(texts: pa.Array) -> np.ndarray:
    """Return a boolean mask of the n-gram hash buckets in each lowercased, space-padded text."""
    presence = np.zeros((len(texts), _NUM_HASH_BUCKETS), bool)
    for row, text in zip(presence, to_bytes_array(pc.utf8_lower(texts)), strict=True):
        data = np.frombuffer(b" " + text + b" ", np.uint8)
        for chunk in iter_slices(len(data), _MAX_BATCH_BYTES):
            values = (
                data[chunk.start : chunk.stop + _MAX_NGRAM_LENGTH - 1].astype(np.uint32)
                + 1
            )
            hashes = np.zeros_like(values)
            for offset in range(min(_MAX_NGRAM_LENGTH, len(values))):
                hashes = (hashes[: len(values) - offset] ^ values[offset:]) * np.uint32(
                    0x9E3779B1
                )
                row[(hashes >> (32 - _HASH_BITS)).astype(np.intp)] = True
    return presence


@dataclass(frozen=True)
class _Landmarks:
    """Bit-packed landmark features (a row per bucket, a bit per landmark) and L2 scale factors."""

    bits: np.ndarray
    scale: np.ndarray

    def features(self, buckets: np.ndarray | slice) -> np.ndarray:
        """Return the normalized features for the given buckets, with one column per landmark."""
        return (
            np.unpackbits(self.bits[buckets], axis=1, count=len(self.scale))
            * self.scale
        )


def _build_landmarks(sample: DataFrame) -> _Landmarks:
    """Collect the sampled texts to the driver as bitmaps of a fixed size, regardless of length."""

    def to_bitmaps(texts: pa.Array) -> pa.Array:
        packed = np.packbits(_hash_ngrams(texts), axis=1)
        return pa.array([row.tobytes() for row in packed], pa.binary())

    bitmaps = sample.select("language", "draw", arrow_udf(to_bitmaps, "binary")("text"))
    rows = sorted(bitmaps.collect())
    presence = np.unpackbits(
        np.array([np.frombuffer(row[2], np.uint8) for row in rows]), axis=1
    )
    scale = (presence.sum(axis=1) ** -0.5).astype(np.float32)
    return _Landmarks(np.ascontiguousarray(np.packbits(presence, axis=0).T), scale)


def _solve_kernel_ridge(
    sample: DataFrame, basis: _Landmarks, num_languages: int, ridge: float
) -> np.ndarray:
    """Solve ``(K'K + ridge * M) a = K'Y`` for the coefficients ``a``.

    ``K`` is the kernel matrix between the sample and the landmarks, ``M`` is the Gram matrix of the
    landmarks, and ``Y`` is +1 for a text's language and -1 for the others. Each task returns only
    its partial sums of ``K'K`` and ``K'Y``.
    """
    num_landmarks = len(basis.scale)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_landmarks, num_landmarks + num_languages))
        for batch in batches:
            targets = 2 * np.eye(num_languages)[batch["language"].to_numpy()] - 1
            for rows, buckets, features in iter_feature_batches(batch["text"]):
                chunks = iter_slices(len(buckets), 4096)
                kernel = sum(
                    features[:, chunk] @ basis.features(buckets[chunk])
                    for chunk in chunks
                )
                total += kernel.T @ np.hstack([kernel, targets[rows]])
        yield pa.record_batch({"sums": [total.tobytes()]})

    partials = (
        sample.repartition(_NUM_FIT_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    total = sum(np.frombuffer(row.sums).reshape(num_landmarks, -1) for row in partials)
    gram = sum(
        chunk.T @ chunk
        for chunk in map(basis.features, iter_slices(_NUM_HASH_BUCKETS, 8192))
    )
    return np.linalg.lstsq(
        total[:, :num_landmarks] + ridge * gram, total[:, num_landmarks:], rcond=1e-9
    )[0]
