"""Greedy WordPiece token counting in time linear in the text length.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021). The paper stores the
tokens popped by each failure link; this version stores only their count and never builds tokens.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from barhouse.llm.piece_normalizer import SPACE_MARK
from barhouse.llm.pieces import PieceModel
from barhouse.llm.tables import unwrap_rows, wrap_rows
from barhouse.llm.texts import (
    NOT_SPACE,
    Texts,
    WordCache,
    map_texts,
    segment_sums,
    to_struct_array,
)

CONTINUATION = "##"
# Limit the automaton's size, as it is copied to every task. It has at most one node per character.
MAX_NODES = 4_000_000

# Each punctuation mark, including all ASCII symbols, is its own word. The rest splits on whitespace.
_WORD = regex.compile(r"[^\s\p{P}!-/:-@\[-`{-~]+|\S")
_WORD_START, _WITHIN_WORD, _NO_LINK = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class LongestMatchAutomaton:
    """A WordPiece trie with failure links. Continuation pieces start with `##`.

    When a node has no edge for the next character, greedy matching emits `pops[node]` pieces
    and resumes at `links[node]`, the node for the prefix of the next piece.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        if len(self.edges) > MAX_NODES:
            raise ValueError(f"the vocabulary needs more than {MAX_NODES} nodes")
        self.links, self.pops = [_NO_LINK] * len(self.edges), [0] * len(self.edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _WITHIN_WORD, 1
                else:
                    self._link(node, parent, character)

    def _insert(self, piece: str) -> int:
        node = _WITHIN_WORD if piece.startswith(CONTINUATION) else _WORD_START
        for character in piece.removeprefix(CONTINUATION):
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, node: int, parent: int, character: str) -> None:
        link, pops = self.links[parent], self.pops[parent]
        while link != _NO_LINK and character not in self.edges[link]:
            link, pops = self.links[link], pops + self.pops[link]
        if link != _NO_LINK:
            self.links[node], self.pops[node] = self.edges[link][character], pops

    def count(self, word: str) -> int:
        """Count a word's tokens using longest-match-first, or return 0 if tokenization fails."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, total = _WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                node, total = links[node], total + pops[node]
                if node == _NO_LINK:
                    return 0
            node = next_node
        while node != _WITHIN_WORD:
            node, total = links[node], total + pops[node]
            if node == _NO_LINK:
                return 0
        return total


def to_wordpiece_vocabulary(model: PieceModel) -> list[str]:
    """Convert the text pieces of a SentencePiece model to a WordPiece vocabulary."""
    processor = model.processor()
    pieces = (
        processor.id_to_piece(piece_id)
        for piece_id in range(processor.get_piece_size())
        if not (processor.is_control(piece_id) or processor.is_byte(piece_id))
        and piece_id != processor.unk_id()
    )
    return [
        piece[1:] if piece[0] == SPACE_MARK else CONTINUATION + piece
        for piece in pieces
    ]


def count_tokens(
    documents: DataFrame, vocabulary: Iterable[str], lower_case: bool = False
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each full text using a WordPiece vocabulary.

    Words are split on whitespace, and each punctuation mark is a word. Words of any length are
    tokenized longest-match-first; one that fails counts once in both `n_tokens` and `n_unknown`.

    Null or empty text gets zero counts. Rows are counted independently and duplicates are kept.
    Other columns pass through unless an output column has the same name. No shuffle is required.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def count_chunk(chunk: str) -> tuple[int, int, int]:
        if chunk.isalnum():
            n_pieces = automaton.count(chunk)
            return (1, n_pieces, 0) if n_pieces else (1, 1, 1)
        counts = [automaton.count(word) for word in _WORD.findall(chunk)]
        return len(counts), sum(counts) + counts.count(0), counts.count(0)

    def process_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
        counts_type = pa.list_(pa.int32(), len(_COUNT_COLUMNS))
        cache = WordCache(
            lambda chunks: pa.array(list(map(count_chunk, chunks)), counts_type)
        )
        for texts in batches:
            chunks = texts.words(NOT_SPACE)
            counts = (
                cache(chunks.strings())
                .flatten()
                .to_numpy()
                .reshape(-1, len(_COUNT_COLUMNS))
            )
            totals = (segment_sums(column, chunks.offsets) for column in counts.T)
            yield to_struct_array(**dict(zip(_COUNT_COLUMNS, totals)))

    text = lower("row.text") if lower_case else col("row.text")
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return unwrap_rows(wrap_rows(documents), map_texts(text, process_batches, schema))
