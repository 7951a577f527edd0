"""SentencePiece text normalisation that maps each normalised byte to its source offset."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SPACE = ord(" ")
# SentencePiece escapes a space as U+2581. Normalised text here uses a single space byte for both.
SPACE_MARK = "▁"

_MARK_BYTES = SPACE_MARK.encode()
# Bit masks for a 32-bit unit in the double-array trie of a compiled character map.
_LABEL = 0x800000FF
_HAS_LEAF = 0x100
_WIDE_OFFSET = 0x200
_VALUE = 0x7FFFFFFF

# A byte range and its replacement: (start, end, replacement).
Rewrite = tuple[int, int, bytes]


class CharacterMap:
    """A compiled character map: a trie of source strings whose leaves point to replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4")
        self._replacements = compiled[4 + trie_size :]

    def longest_rules(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Map each offset where a rule matches to the end and replacement of the longest match.

        Trie traversal is vectorised over all start offsets and advances one byte per iteration.
        """
        if not len(self._units):
            return {}
        codes = np.frombuffer(text + b"\0", np.uint8)
        rules = {}
        depth = 0
        starts = np.arange(len(text))
        nodes = np.full(len(text), _decode_offset(self._units[0]))
        while len(starts):
            labels = codes[starts + depth]
            nodes = nodes ^ labels
            units = self._units[nodes]
            is_match = ((units & _LABEL) == labels) & (labels != 0)
            starts = starts[is_match]
            units = units[is_match]
            depth = depth + 1
            nodes = nodes[is_match] ^ _decode_offset(units)
            has_leaf = (units & _HAS_LEAF) != 0
            replacement_offsets = self._units[nodes[has_leaf]] & _VALUE
            for start, offset in zip(
                starts[has_leaf].tolist(), replacement_offsets.tolist()
            ):
                replacement = self._replacements[
                    offset : self._replacements.index(0, offset)
                ]
                rules[start] = (start + depth, replacement)
        return rules


def _decode_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & _WIDE_OFFSET) >> 6)


@dataclass(frozen=True)
class Normalizer:
    """A model's text normalisation rules. User-defined `symbols` bypass the character map."""

    character_map: CharacterMap
    add_prefix_space: bool
    collapse_spaces: bool
    symbols: Sequence[bytes] = ()

    def align(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and an offset into `text` for each byte, plus an end offset.

        Each byte maps to the start of the character or rule match that produced it.
        """
        rewrites = list(self._rewrites(text))
        normalized, offsets = _apply_rewrites(
            text, _find_character_starts(text), rewrites
        )
        if self.collapse_spaces:
            is_space = np.frombuffer(b" " + normalized, np.uint8) == SPACE
            keep_mask = ~(is_space[1:] & is_space[:-1])
            normalized = np.frombuffer(normalized, np.uint8)[keep_mask].tobytes()
            offsets = offsets[np.append(keep_mask, True)]
        marks = (
            re.finditer(_MARK_BYTES, normalized) if _MARK_BYTES in normalized else ()
        )
        normalized, offsets = _apply_rewrites(
            normalized, offsets, ((*mark.span(), b" ") for mark in marks)
        )
        if self.add_prefix_space and text:
            start = _skip_leading_spaces(text, rewrites) if self.collapse_spaces else 0
            normalized = b" " + normalized
            offsets = np.concatenate([np.int32([start]), offsets])
        if self.collapse_spaces:
            normalized = normalized.rstrip(b" ")
        return normalized, offsets[: len(normalized) + 1]

    def _rewrites(self, text: bytes) -> Iterator[Rewrite]:
        """Yield non-overlapping rewrites using leftmost-longest matching."""
        rules = self.character_map.longest_rules(text)
        for symbol in sorted(self.symbols, key=len) if rules else ():
            for match in re.finditer(b"(?=%s)" % re.escape(symbol), text):
                rules[match.start()] = (match.start() + len(symbol), symbol)
        cursor = 0
        for start in sorted(rules):
            if start >= cursor:
                cursor, replacement = rules[start]
                yield start, cursor, replacement


def _find_character_starts(text: bytes) -> np.ndarray:
    starts = np.arange(len(text) + 1, dtype=np.int32)
    if not text.isascii():
        continuation_indices = np.flatnonzero(
            np.frombuffer(text, np.uint8) >> 6 == 0b10
        )
        for _ in range(3):
            starts[continuation_indices] = starts[continuation_indices - 1]
    return starts


def _skip_leading_spaces(text: bytes, rewrites: list[Rewrite]) -> int:
    rules = {start: (end, replacement) for start, end, replacement in rewrites}
    pos = 0
    while (rule := rules.get(pos, (pos + 1, text[pos : pos + 1])))[1] == b" ":
        pos = rule[0]
    return pos


def _apply_rewrites(
    text: bytes, offsets: np.ndarray, rewrites: Iterable[Rewrite]
) -> tuple[bytes, np.ndarray]:
    """Rewrite `text` and its source offsets. `rewrites` must be sorted and non-overlapping."""
    parts = []
    repeats = np.ones(len(offsets), np.int32)
    cursor = 0
    for start, end, replacement in rewrites:
        parts += text[cursor:start], replacement
        repeats[start], repeats[start + 1 : end], cursor = len(replacement), 0, end
    if not parts:
        return text, offsets
    return b"".join([*parts, text[cursor:]]), np.repeat(offsets, repeats)
