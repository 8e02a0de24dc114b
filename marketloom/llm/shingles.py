"""Hashed word shingles and MinHash signatures for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from marketloom.llm.workers import to_bytes_array, iter_slices

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SHINGLE_BATCH_SIZE = 512


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return its 64-bit word hashes. Nulls have none."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_bytes_array(vocabulary)), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces empty strings, which must be dropped.
    empty_positions = np.flatnonzero(indices == pc.index(vocabulary, "").as_py())
    end_offsets = pc.list_value_length(words).to_numpy().cumsum()
    return np.split(
        hashes[np.delete(indices, empty_positions)],
        end_offsets - empty_positions.searchsorted(end_offsets),
    )[:-1]


def shingle_hashes(hashed_words: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``shingle_size`` consecutive words, in order.

    Non-empty input shorter than ``shingle_size`` yields a single shingle.
    """
    n_shingles = max(len(hashed_words) - shingle_size + 1, min(len(hashed_words), 1))
    shingles = hashed_words[:n_shingles]
    for offset in range(1, min(shingle_size, len(hashed_words))):
        shingles = (shingles ^ (shingles >> 29)) * HASH_MULTIPLIER + hashed_words[
            offset : offset + n_shingles
        ]
    return shingles


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def permutation_multipliers(n_permutations: int) -> np.ndarray:
    """Return odd multipliers, identical on every machine, that each permute the 32-bit integers."""
    return np.array(
        [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(n_permutations)],
        np.uint32,
    )


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum shingle hash under each permutation."""
    truncated_hashes = (shingles >> 32).astype(np.uint32)[:, None]
    signature = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for batch in iter_slices(len(truncated_hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            (truncated_hashes[batch] * multipliers).min(axis=0),
            out=signature,
        )
    return signature
