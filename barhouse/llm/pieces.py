"""SentencePiece encoding and decoding, with byte offsets into the original text.

Texts are normalised in Python to record their alignment. The model's merges then tokenise each
distinct word once per task, and the piece widths are mapped through the alignment to offsets.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from barhouse.llm.piece_normalizer import SPACE, SPACE_MARK, CharacterMap, Normalizer
from barhouse.llm.tables import unwrap_rows, wrap_rows
from barhouse.llm.texts import (
    Texts,
    WordCache,
    list_array_from_arrays,
    map_texts,
    lengths_to_offsets,
    to_struct_array,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# Limit the model size, because every task receives a copy.
MAX_MODEL_BYTES = 64 * 1024**2

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _NORMAL, _USER_DEFINED, _BYTE = 1, 3, 1, 4, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP, _ADD_PREFIX, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Append to a serialised model to disable its character map, prefix space and space collapsing.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


@dataclass(frozen=True)
class PieceModel:
    """A serialised model with its normaliser and each piece's width in normalised bytes."""

    serialized: bytes
    normalizer: Normalizer
    widths: np.ndarray
    stays_within_words: bool

    @staticmethod
    def load(path: str | None = None) -> "PieceModel":
        """Load a model from `path`, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return PieceModel.parse(model_path.read_bytes())

    @staticmethod
    def parse(serialized: bytes) -> "PieceModel":
        """Parse a serialised model. Its pieces must mark spaces at the start of words."""
        if len(serialized) > MAX_MODEL_BYTES:
            raise ValueError(f"a model may have {MAX_MODEL_BYTES} bytes at most")
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "the model's pieces must mark spaces at the start of words"
            )
        entries = (
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        )
        pieces = [
            (entry[_PIECE_TEXT], entry.get(_PIECE_TYPE, _NORMAL)) for entry in entries
        ]
        normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            add_prefix_space=bool(normalizer_spec.get(_ADD_PREFIX, True)),
            collapse_spaces=bool(normalizer_spec.get(_COLLAPSE_SPACES, True)),
            symbols=[
                text for text, piece_type in pieces if piece_type == _USER_DEFINED
            ],
        )
        unescaped = [
            b"?" if piece_type == _BYTE else text.replace(SPACE_MARK.encode(), b" ")
            for text, piece_type in pieces
        ]
        crosses_words = b" " not in unescaped or any(
            re.search(b"[^ ] ", text) for text in unescaped
        )
        stays_within_words = trainer_spec.get(_MODEL_TYPE) == _BPE and not crosses_words
        widths = np.array([len(text) for text in unescaped], np.int32)
        return PieceModel(serialized, normalizer, widths, stays_within_words)

    def processor(self) -> SentencePieceProcessor:
        """Create a `SentencePieceProcessor` for this model."""
        return SentencePieceProcessor(model_proto=self.serialized)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]


class PieceEncoder:
    """Per-task batch encoder that appends the EOS id to each text's token ids."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._cutter = SentencePieceProcessor(
            model_proto=model.serialized + _NO_NORMALISATION
        )
        self._end = np.array([self._cutter.eos_id()], np.int32)
        self._ids_of_words = WordCache(partial(_tokenize_words, self._cutter))

    def ids(self, texts: Texts) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return self._cut([self._model.normalizer.align(text)[0] for text in texts])

    def ids_and_bounds(self, texts: Texts) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each text's token ids and byte offsets (each token's start, plus the final end)."""
        normalized_texts, source_offsets = zip(
            *map(self._model.normalizer.align, texts)
        )
        ids = self._cut(list(normalized_texts))
        return ids, list(map(self._project, ids, normalized_texts, source_offsets))

    def _cut(self, normalized_texts: list[bytes]) -> list[np.ndarray]:
        batch = Texts.of(normalized_texts)
        is_word_start = np.zeros(len(batch.data) + 1, np.bool_)
        if self._model.stays_within_words:
            is_space = batch.codes == SPACE
            is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[batch.offsets] = True
        bounds = np.flatnonzero(is_word_start)
        ids_by_word = self._ids_of_words(batch.cut(bounds))
        id_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(bounds, batch.offsets)
        ].tolist()
        ids = ids_by_word.values.to_numpy()
        return [
            np.concatenate([ids[a:b], self._end])
            for a, b in zip(id_offsets, id_offsets[1:])
        ]

    def _project(
        self, ids: np.ndarray, normalized: bytes, source_offsets: np.ndarray
    ) -> np.ndarray:
        widths = self._model.widths[ids]
        if self._cutter.unk_id() in ids:
            # An unknown token has no fixed width, so re-encode as strings to measure it.
            pieces = self._cutter.encode(normalized.decode(), out_type=str)
            widths[:-1] = [
                len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces
            ]
        widths[-1] = 0
        return source_offsets[lengths_to_offsets(widths)]


def _tokenize_words(
    processor: SentencePieceProcessor, words: list[str]
) -> pa.ListArray:
    return pa.array(
        processor.encode(words, num_threads=1) if words else [], pa.list_(pa.int32())
    )


def encode_pieces(
    documents: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Add token `ids`, matching the SentencePiece library, and `byte_offsets` for each full text.

    Piece `i` covers the UTF-8 byte range [`byte_offsets[i]`, `byte_offsets[i + 1]`) of the text
    before normalisation. When several pieces come from one character, the last covers its bytes
    and the others have empty spans, as does the EOS id appended to every text. `round_trip` also
    adds `decoded`, the text decoded from the ids.

    A null or empty text yields only the EOS id. Rows are encoded independently and duplicates are
    kept. Other columns are preserved unless an output column has the same name. No shuffle occurs.
    """

    def encode(batches: Iterator[Texts]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        processor = model.processor()
        for texts in batches:
            ids, offsets = encoder.ids_and_bounds(texts)
            extra_fields = (
                {"decoded": _decode_batch(processor, ids)} if round_trip else {}
            )
            yield to_struct_array(
                ids=list_array_from_arrays(ids, np.int32),
                byte_offsets=list_array_from_arrays(offsets, np.int32),
                **extra_fields,
            )

    schema = "ids array<int>, byte_offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return unwrap_rows(wrap_rows(documents), map_texts(col("row.text"), encode, schema))


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode each array of token ids to text. A null or empty array yields an empty string."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        for batch in batches:
            yield _decode_batch(processor, batch.to_numpy(zero_copy_only=False))

    non_null_ids = array_compact(coalesce(ids.cast("array<int>"), array()))
    return arrow_udf(decode, "string")(non_null_ids)


def _decode_batch(
    processor: SentencePieceProcessor, ids: list[np.ndarray]
) -> pa.StringArray:
    return pa.array(
        [processor.decode(row.tolist()) if len(row) else "" for row in ids], pa.string()
    )
