"""Tests comparing the longest-match automaton with greedy matching and a WordPiece tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from barhouse.llm.queries import word_piece_counts
from barhouse.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    to_wordpiece_vocabulary,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

PIECES = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


def count_tokens_greedily(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(max_examples=500)
@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=12), max_size=10))
def test_automaton_counts_equal_greedy_matching(
    initial_pieces, continuation_pieces, words
):
    automaton = LongestMatchAutomaton(
        [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    )
    assert list(map(automaton.count, words)) == [
        count_tokens_greedily(w, initial_pieces, continuation_pieces) for w in words
    ]


def test_automaton_handles_quadratic_worst_case_of_greedy_matching():
    automaton = LongestMatchAutomaton(["a", "##a", "##" + "a" * 5_000 + "b"])
    assert automaton.count("a" * 1_000_000) == 1_000_000


def test_count_tokens_returns_word_token_and_unknown_counts(spark):
    vocabulary = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "!"]
    df = documents(spark, ["ABCDZ abcd!? abcdx", None])
    rows = collect_sorted_by_id(
        count_tokens(df, vocabulary, lower_case=True).drop("text")
    )
    assert list(map(tuple, rows)) == [(0, 5, 8, 2), (1, 0, 0, 0)]


def assert_matches_reference_tokenizer(rows, texts, model):
    pieces = dict.fromkeys(["[UNK]", *to_wordpiece_vocabulary(model)])
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(piece_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    for row, encoded in zip(
        rows, tokenizer.encode_batch([t or "" for t in texts]), strict=True
    ):
        expected = len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)
        assert (row.n_words, row.n_tokens, row.n_unknown) == expected


def test_edge_case_counts_match_reference_tokenizer(spark, model):
    texts = [text and text[:300] for text in EDGE_CASE_TEXTS]
    assert_matches_reference_tokenizer(
        collect_sorted_by_id(
            count_tokens(documents(spark, texts), to_wordpiece_vocabulary(model))
        ),
        texts,
        model,
    )


def test_word_piece_counts_query_matches_reference_tokenizer(
    spark, model, sample_dir, sample_texts
):
    assert_matches_reference_tokenizer(
        collect_sorted_by_id(word_piece_counts(spark, sample_dir)), sample_texts, model
    )
