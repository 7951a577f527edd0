"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the position pairs of matching words, ascending in both sequences.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence
    is kept. After pairing the matching words adjacent to the anchors, each remaining gap is aligned
    the same way, since more words are unique within a smaller range.
    """
    pairs: list[Pair] = []
    gaps = [(0, 0, len(text), len(template))]
    while gaps:
        text_lo, template_lo, text_hi, template_hi = gaps.pop()
        while (
            0 < text_lo < text_hi
            and template_lo < template_hi
            and text[text_lo] == template[template_lo]
        ):
            pairs.append((text_lo, template_lo))
            text_lo = text_lo + 1
            template_lo = template_lo + 1
        while (
            text_lo < text_hi < len(text)
            and template_lo < template_hi
            and text[text_hi - 1] == template[template_hi - 1]
        ):
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            pairs.append((text_hi, template_hi))
        text_index, template_index = _index_unique_words(
            text, text_lo, text_hi
        ), _index_unique_words(template, template_lo, template_hi)
        candidates = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        if anchors := longest_increasing(candidates):
            pairs += anchors
            boundaries = [
                (text_lo - 1, template_lo - 1),
                *anchors,
                (text_hi, template_hi),
            ]
            gaps += [
                (a + 1, b + 1, *end) for (a, b), end in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def _index_unique_words(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for pos in range(start, end):
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}


def longest_increasing(pairs: list[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by second element, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for idx, (_, position) in enumerate(pairs):
        pile = bisect_left(pile_tops, position, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [idx]
    subsequence = []
    idx = pile_tops[-1] if pile_tops else None
    while idx is not None:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]
