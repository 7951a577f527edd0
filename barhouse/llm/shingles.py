"""Word shingle (n-gram) sets, represented as sorted 64-bit hashes.

Words are split on ASCII whitespace and only A to Z are lowercased. A text shorter than the shingle
size yields one shingle, and a null text or one without words yields none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from barhouse.llm.texts import (
    NOT_SPACE,
    Texts,
    hash_ngrams,
    list_array_from_arrays,
    map_texts,
    mix_bits,
    to_struct_array,
)


def shingle_set(text: Column, n_words: int) -> Column:
    """Return the hashes of a text's distinct shingles in ascending order."""

    def shingle_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
        return (
            list_array_from_arrays(_compute_shingle_sets(texts, n_words), np.int64)
            for texts in batches
        )

    return map_texts(text, shingle_batches, "array<long>")


def shingle_profile(text: Column, n_words: int, percent: int) -> Column:
    """Summarise a text's shingle set as `n_shingles`, a 128-bit `digest` and `least`.

    `least` is a prefix of the sorted set: the smallest `percent` percent of the hashes, plus one.
    """

    def profile_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = _compute_shingle_sets(texts, n_words)
            yield to_struct_array(
                n_shingles=np.array([len(hashes) for hashes in sets]),
                digest=pa.array([xxhash.xxh3_128_digest(hashes) for hashes in sets]),
                least=list_array_from_arrays(
                    [hashes[: len(hashes) * percent // 100 + 1] for hashes in sets],
                    np.int64,
                ),
            )

    return map_texts(
        text, profile_batches, "n_shingles long, digest binary, least array<long>"
    )


def _compute_shingle_sets(texts: Texts, n_words: int) -> list[np.ndarray]:
    words = texts.lower().words(NOT_SPACE)
    word_hashes = words.hashes()
    offsets = words.offsets.tolist()
    shingles = mix_bits(hash_ngrams(word_hashes, n_words)).view(np.int64)
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= n_words:
            sorted_hashes = np.sort(shingles[start : end - n_words + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1)).view(np.int64)
            )
    return sets
