"""Tests for PII and quasi-identifier redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import col

from barhouse.llm.personal_data import ENTITY_KINDS, find_entity_spans, listed
from barhouse.llm.queries import personal_data_spans
from barhouse.llm.sanitisation import Sanitiser
from corpus_pipeline import hide_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitised(spark, texts, **options):
    return collect_sorted_by_id(Sanitiser(**options).sanitise(documents(spark, texts)))


def test_entity_spans_match_reference_patterns(spark):
    fragments = [
        *"a.@+- (0é😀\n",
        "a@b.c",
        "1.2",
        ".255",
        ".256",
        "0000",
        "4111 1111",
        "+1 555",
        "18",
    ]
    fragments += ["4111111111111111", "0" * 13, "10.0.0.1", "+1 (555) 010-0199"]
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6_000)
    ]
    rows = collect_sorted_by_id(
        documents(spark, texts).withColumn("spans", find_entity_spans(col("text")))
    )
    assert {span.kind for row in rows for span in row.spans} == set(REFERENCE_RULES)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.spans] == find_reference_spans(
            row.text
        ), repr(row.text)


def test_scales_to_long_character_runs_and_many_spans(spark):
    long_runs = " ".join(
        ["7" * 400_000, "a" * 400_000, "1-" * 200_000, "x@" + "b." * 100_000 + "c"]
    )
    rows = sanitised(spark, [long_runs, "é a@example.com " * 40_000])
    assert rows[0].sanitised == long_runs[: long_runs.index("x@")] + "[EMAIL]"
    assert rows[1].sanitised == "é [EMAIL] " * 40_000


def test_generalises_or_removes_quasi_identifiers_and_preserves_other_documents(spark):
    texts = [
        "the Zookeeper of Quimby wrote to ann@example.com",
        "﻿😀 ask ANN@example.com﻿, the zookeeper from Quimby, once",
        "the only mention of bob@example.com +4111 1111 1111 1111 or +1 000 000 000 0008",
        *[f"the zoo of a zoologist from town {n} wrote to ask once" for n in range(20)],
        *EDGE_CASE_TEXTS,
    ]
    assert [row.sanitised for row in sanitised(spark, texts)] == [
        "the zoo* of [REMOVED] wrote to [EMAIL]",
        "﻿😀 ask [EMAIL]﻿, the zoo* from [REMOVED], once",
        "the only mention of [EMAIL] +[CARD] or [PHONE]",
        *texts[3:],
    ]


def test_exact_duplicates_add_no_evidence_and_listed_entities_are_redacted(spark):
    texts = ["rare words about Jo Example"] * 3 + ["banjo example"] * 9
    rows = sanitised(
        spark, texts, kinds=[*ENTITY_KINDS, listed("name", ["jo example"])]
    )
    assert [row.sanitised for row in rows] == ["rare words about [NAME]"] * 3 + texts[
        3:
    ]


def test_contact_list_avoids_cross_join_of_addresses_and_names(spark):
    entries = [f"member{i} u{i}@example.com" for i in range(20_000)]
    rows = sanitised(spark, ["\n".join(entries), *entries])
    redacted = ["mem* [EMAIL]"] * len(entries)
    assert [row.sanitised for row in rows] == ["\n".join(redacted), *redacted]


def test_single_text_is_sufficient_evidence_with_zero_discount(spark):
    texts = ["the Quimby ann@example.com", *["the quick"] * 9]
    assert sanitised(spark, texts, discount=0)[0].sanitised == "the qui* [EMAIL]"


@pytest.mark.parametrize("n_copies", [1, 2])
def test_protects_entity_seen_in_one_text_and_discounts_weak_evidence(spark, n_copies):
    # The token is synthetic.
    texts = ["the heron token 7f3a9c01 of ann@example.com"] * n_copies
    texts += ["the heron", *["the token of"] * 2_000] * n_copies
    rows = collect_sorted_by_id(hide_personal_data(spark, documents(spark, texts), ""))
    redacted = ["the heron token [REMOVED] of [EMAIL]"] * n_copies
    assert [row.text for row in rows] == redacted + texts[n_copies:]
    undiscounted = sanitised(spark, texts, discount=0)[0].sanitised
    assert undiscounted == "the [REMOVED] token [REMOVED] of [EMAIL]"


def test_redacts_contact_list_of_people_mentioned_nowhere_else(spark):
    entries = [f"member{i} u{i}@example.com" for i in range(20_000)]
    texts = [
        "\n".join([*entries, "desk@example.com"]),
        *["memo desk@example.com"] * 2_000,
    ]
    redacted = "\n".join([*["mem* [EMAIL]"] * len(entries), "[EMAIL]"])
    assert [row.sanitised for row in sanitised(spark, texts)] == [
        redacted,
        *["memo [EMAIL]"] * 2_000,
    ]


def test_redacted_terms_match_brute_force(spark):
    rng = random.Random(2)
    terms = [generate_text(n % 110, 12, n_distinct=300).split() for n in range(120)]
    entities = [
        {f"10.0.0.{rng.randrange(12)}" for _ in range(n % 3)} for n in range(110)
    ]
    entities += entities[:10]
    texts = [
        " ".join([*doc_terms, *sorted(doc_entities)])
        for doc_terms, doc_entities in zip(terms, entities)
    ]

    def exceeds_max_disclosure(term, entity):
        term_docs = {n for n, doc_terms in enumerate(terms) if term in doc_terms}
        entity_docs = {
            n for n, doc_entities in enumerate(entities) if entity in doc_entities
        }
        shared_docs = term_docs & entity_docs
        n_distinct_texts = len({texts[n] for n in shared_docs})
        discounted_count = (
            len(shared_docs) * (n_distinct_texts - 0.5) / n_distinct_texts
        )
        pmi = math.log(
            discounted_count * len(texts) / len(term_docs) / len(entity_docs)
        )
        information_content = math.log(len(texts) / len(entity_docs))
        return pmi > 0.6 * information_content

    rows = sanitised(spark, texts, max_disclosure=0.6)
    redacted_terms = [
        [r.text[s.start : s.end] for s in r.spans if s.kind == "term"] for r in rows
    ]
    assert sum(map(len, redacted_terms)) > 50
    for actual, doc_terms, doc_entities in zip(
        redacted_terms, terms, entities, strict=True
    ):
        assert actual == [
            term
            for term in doc_terms
            if any(exceeds_max_disclosure(term, entity) for entity in doc_entities)
        ]


def test_query_counts_and_hashes_match_reference_spans(spark, sample_dir, sample_texts):
    for row, text in zip(
        collect_sorted_by_id(personal_data_spans(spark, sample_dir)),
        sample_texts,
        strict=True,
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term:")
        ] == expected_spans
        assert expected_spans or not row.spans
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )
