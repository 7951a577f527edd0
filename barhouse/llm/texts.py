"""Text batches stored as flat byte arrays for vectorized word splitting and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BATCH_BYTES = 2 * 1024**2
CACHE_BYTES = 32 * 1024**2

_BYTES = np.arange(256)
# Masks of the bytes that count as part of a word. Both include all non-ASCII bytes.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_array_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_array_from_arrays(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. Requires at least one array."""
    values = np.concatenate(arrays, dtype=dtype, casting="unsafe")
    return list_array_from_offsets(
        values, lengths_to_offsets([len(array) for array in arrays])
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with the SplitMix64 finalizer, so each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Hash every n-gram of `n_words` consecutive words."""
    count = max(len(word_hashes) - n_words + 1, 0)
    hashes = np.full(count, n_words, np.uint64)
    for shift in range(n_words):
        hashes = (hashes ^ (hashes >> 32)) * _GOLDEN + word_hashes[
            shift : shift + count
        ]
    return hashes


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @staticmethod
    def of(texts: list[bytes]) -> "Texts":
        """Create a batch from a list of encoded texts."""
        return Texts(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        offsets = self.offsets.tolist()
        return (self.data[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def codes(self) -> np.ndarray:
        """A uint8 view of the data."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Return the batch with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def cut(self, offsets: np.ndarray) -> pa.StringArray:
        """Return the strings between consecutive offsets without copying the data."""
        offset_buffer = pa.py_buffer(offsets.astype(np.int32))
        return pa.StringArray.from_buffers(
            len(offsets) - 1, offset_buffer, pa.py_buffer(self.data)
        )

    def words(self, byte_mask: np.ndarray) -> "Words":
        """Split each text into words: maximal runs of the bytes selected by `byte_mask`."""
        in_word = np.frombuffer(self.data.translate(byte_mask.tobytes()), np.bool_)
        continues_word = np.zeros(len(in_word) + 1, np.bool_)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        return self.texts.cut(bounds).take(np.arange(0, len(bounds) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        data = self.texts.data
        uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_bits(uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_word_ids = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_extra)
        offsets = 8 * concat_ranges(1, n_extra)
        chunks = uint64_view[self.starts[word_ids] + offsets]
        chunks &= _LOW_BYTES[np.minimum(lengths[word_ids] - offsets, 8)]
        np.add.at(
            hashes,
            word_ids,
            mix_bits(mix_bits(chunks) + offsets.astype(np.uint64) * _GOLDEN),
        )
        return mix_bits(hashes + lengths.astype(np.uint64) * _GOLDEN)


class WordCache:
    """A size-bounded cache that memoizes an expensive per-word function."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, words: pa.StringArray) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        n_cached = len(self._words)
        # Dictionary indices follow first-seen order, so cached words keep their indices.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_values = self._compute(
            encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        keys = encoded.dictionary
        values = pa.concat_arrays([self._values, new_values])
        # On eviction, keep the earliest words, which tend to be the most frequent.
        n_retained = (
            len(keys) if keys.nbytes + values.nbytes <= CACHE_BYTES else n_cached // 2
        )
        self._words, self._values = keys[:n_retained], values[:n_retained]
        return values.take(encoded.indices[n_cached:])


def map_texts(
    text: Column,
    func: Callable[[Iterator[Texts]], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply `func` to each task's text batches as an Arrow UDF, returning one value per text.

    Nulls are treated as empty strings and malformed bytes as U+FFFD. Texts are never split, so a
    batch can exceed `BATCH_BYTES`, but by less than the size of its last text.
    """

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(texts for array in arrays for texts in _iter_batches(array))
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    valid_text = make_valid_utf8(coalesce(text.cast("string"), lit("")))
    return arrow_udf(process_batches, return_type)(valid_text)


def _iter_batches(array: pa.Array) -> Iterator[Texts]:
    array = array.cast(pa.large_string())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    start_row = 0
    while start_row < len(array):
        end_row = min(
            np.searchsorted(offsets, offsets[start_row] + BATCH_BYTES), len(array)
        )
        start, end = offsets[start_row], offsets[end_row]
        yield Texts(
            data[start:end].to_pybytes(), offsets[start_row : end_row + 1] - start
        )
        start_row = end_row
