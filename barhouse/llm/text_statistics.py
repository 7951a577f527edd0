"""Text quality statistics for any language that separates words with spaces."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from barhouse.llm.texts import (
    NOT_SPACE,
    Texts,
    hash_ngrams,
    list_array_from_offsets,
    map_texts,
    segment_sums,
)

_BYTE_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "lines",
    "short_words",
    "long_words",
    "doubled_words",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
PHRASE_WORDS = 5


def text_statistics(text: Column) -> Column:
    """Return an array of `STATISTICS` for each full text, or all zeros for null or empty text.

    Values are transformed to be closer to normally distributed: word count and mean word length
    use a log transform, and the rest, which are ratios, use an arcsine square root transform.
    """

    def process_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
        for texts in batches:
            yield list_array_from_offsets(
                compute_batch_statistics(texts).ravel(),
                np.arange(len(texts) + 1) * len(STATISTICS),
            )

    return map_texts(text, process_batches, "array<double>")


def compute_batch_statistics(texts: Texts) -> np.ndarray:
    """Compute one row of `text_statistics` values for each text in a batch."""
    words = texts.words(NOT_SPACE)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_ids = words.owners()
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    n_words = np.maximum(words.counts, 1)
    word_bytes = segment_sums(lengths, words.offsets)

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    def count_repeated_ngrams(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's duplicate n-gram count and its highest n-gram frequency."""
        ngrams = hash_ngrams(hashes, n)
        in_same_text = text_ids[: len(ngrams)] == text_ids[n - 1 :]
        # Pack the text index into the high bits of the key, above the truncated hash.
        ngram_text_ids = text_ids[n - 1 :][in_same_text]
        keys = ngram_text_ids << 40 | (ngrams[in_same_text] >> 24).view(np.int64)
        unique_keys, counts = np.unique(keys, return_counts=True)
        max_counts = np.zeros(len(texts), np.int64)
        np.maximum.at(max_counts, unique_keys >> 40, counts)
        return (
            count_per_text(ngram_text_ids) - count_per_text(unique_keys >> 40),
            max_counts,
        )

    repeated_word_counts, top_word_counts = count_repeated_ngrams(1)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    byte_stats = [
        histograms[:, list(members)].sum(axis=1) for members in _BYTE_CLASSES.values()
    ]
    word_stats = [
        np.minimum(histograms[:, ord("\n")] + 1, words.counts),
        count_per_text(text_ids[lengths <= SHORT_WORD_BYTES]),
        count_per_text(text_ids[lengths >= LONG_WORD_BYTES]),
        count_per_text(text_ids[1:][is_adjacent_repeat]),
        top_word_counts,
        repeated_word_counts,
        count_repeated_ngrams(2)[0],
        count_repeated_ngrams(PHRASE_WORDS)[0],
    ]
    ratios = np.vstack([byte_stats / np.maximum(word_bytes, 1), word_stats / n_words])
    log_sizes = np.log1p([words.counts, word_bytes / n_words])
    return np.vstack([log_sizes, np.arcsin(np.sqrt(ratios))]).T
