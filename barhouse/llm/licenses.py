"""Detect license texts and notices in documents using patience alignment against templates."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, struct

from barhouse.llm.license_templates import TEMPLATES, Template
from barhouse.llm.patience import align
from barhouse.llm.tables import unwrap_rows, wrap_rows
from barhouse.llm.texts import ALPHANUMERIC, Texts, Words, map_texts

# Cap the total size, because the templates are serialized to every task.
MAX_TEMPLATE_CHARACTERS = 16 * 1024**2
# Maximum number of start positions tried per template-length span of text.
PLACINGS_PER_LENGTH = 16

# The no-break space, the copyright sign, and typographic spaces, dashes and quotation marks.
_WIDE_PUNCTUATION = re.compile(rb"\xc2[\xa0\xa9\xab\xbb]|\xe2\x80[\x80-\xbf]")
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _Match(NamedTuple):
    """A template match spanning word indices `first` to `last`. Higher `merit` is better."""

    merit: int
    license: str
    coverage: float
    first: int
    last: int


def _words(texts: Texts) -> Words:
    normalized = _WIDE_PUNCTUATION.sub(lambda match: b" " * len(match[0]), texts.data)
    return Texts(normalized, texts.offsets).lower().words(ALPHANUMERIC)


class _TokenizedTemplate:
    """A template split into words. Every match contains at least one of its `keywords`."""

    def __init__(self, template: Template, min_coverage: float):
        self.words, required = (
            _words(Texts.of([text.encode()])).strings().to_pylist()
            for text in template[1:]
        )
        if not self.words or not set(required) <= set(self.words):
            raise ValueError(
                f"a template of {template.license} lacks words that it requires"
            )
        self.license = template.license
        self.required = set(required)
        self.counts = Counter(self.words)
        self.needed = math.ceil(round(min_coverage * len(self.words), 6))
        # Prefer long words because they are rare, and take one more than a match may miss.
        longest_words = sorted(self.words, key=len, reverse=True)[
            : len(self.words) - self.needed + 1
        ]
        self.keywords = set(required[:1] or longest_words)
        self.leeway = 2 + len(self.words) // 4
        self.step = 1 + len(self.words) // PLACINGS_PER_LENGTH

    def may_match(self, counts: Counter[str]) -> bool:
        """Return whether these word counts could reach the minimum coverage, ignoring order."""
        return (self.counts & counts).total() >= self.needed

    def match(self, window: list[str], first: int) -> _Match | None:
        """Align with `window`, which starts at word index `first`, and return the match, if any."""
        if len(window) < self.needed or not self.may_match(Counter(window)):
            return None
        pairs = align(window, self.words)
        if len(pairs) < self.needed or not self.required <= {
            window[pos] for pos, _ in pairs
        }:
            return None
        score = 2 * len(pairs) - len(self.words)
        coverage = len(pairs) / len(self.words)
        return _Match(
            score, self.license, coverage, first + pairs[0][0], first + pairs[-1][0]
        )


class LicenseScanner:
    """Aligns each template with the words around every occurrence of one of its keywords.

    Repeated keywords in a long template make nearly every position a candidate start. Starts within
    one `step` share a window covering them all, so runtime is linear in text length for any template.
    """

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates may have {MAX_TEMPLATE_CHARACTERS} characters at most"
            )
        if not 0 < min_coverage <= 1:
            raise ValueError("the least coverage lies above 0 and is at most 1")
        self._uses: dict[str, list[tuple[_TokenizedTemplate, int]]] = defaultdict(list)
        for tokenized in (
            _TokenizedTemplate(template, min_coverage) for template in templates
        ):
            for pos, word in enumerate(tokenized.words):
                if word in tokenized.keywords:
                    self._uses[word].append((tokenized, pos))

    def scan(self, texts: Texts) -> list[list[tuple[str, float, int, int]]]:
        """Return the license, coverage and byte range of each text's matches, best first."""
        words = _words(texts)
        strings = words.strings()
        keyword_hits = np.flatnonzero(
            pc.is_in(strings, pa.array(list(self._uses), pa.string()))
        )
        text_indices = np.searchsorted(words.offsets, keyword_hits, "right") - 1
        results: list[list[tuple[str, float, int, int]]] = [
            [] for _ in range(len(texts))
        ]
        for text_idx in np.unique(text_indices):
            word_slice = slice(*words.offsets[text_idx : text_idx + 2])
            starts, ends = (
                offsets[word_slice] - texts.offsets[text_idx]
                for offsets in (words.starts, words.ends)
            )
            text_hits = (
                keyword_hits[
                    slice(*np.searchsorted(text_indices, [text_idx, text_idx + 1]))
                ]
                - word_slice.start
            )
            results[text_idx] = [
                (match.license, match.coverage, starts[match.first], ends[match.last])
                for match in self._matches(
                    strings[word_slice].to_pylist(), text_hits.tolist()
                )
            ]
        return results

    def _matches(self, words: list[str], keyword_hits: list[int]) -> Iterator[_Match]:
        # Prefilter by word counts: ordinary prose contains some keywords of every long template,
        # but too few of its other words.
        counts = Counter(words)
        keywords = {words[pos] for pos in keyword_hits}
        hit_templates = {
            template for keyword in keywords for template, _ in self._uses[keyword]
        }
        candidates = {
            t for t in hit_templates if len(words) >= t.needed and t.may_match(counts)
        }
        candidate_starts = {
            (template, (text_pos - template_pos) // template.step * template.step)
            for text_pos in keyword_hits
            for template, template_pos in self._uses[words[text_pos]]
            if template in candidates
        }
        matches = set()
        for template, start in candidate_starts:
            # Try the unpadded window first: it keeps words unique when notices are close together.
            for padding in (0, template.leeway):
                first = max(start - padding, 0)
                end = start + template.step - 1 + len(template.words) + padding
                if match := template.match(words[first:end], first):
                    matches.add(match)
                    if match.coverage == 1:
                        break
        is_matched = np.zeros(len(words), np.bool_)
        for match in sorted(
            matches, key=lambda m: (-m.merit, m.last - m.first, m.first, m[1:])
        ):
            if not is_matched[match.first : match.last + 1].any():
                is_matched[match.first : match.last + 1] = True
                yield match


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add each full text's `matches`, best first, and the top match's `license` and `coverage`.

    A match aligns at least `min_coverage` of a template's words in order, ignoring case and
    punctuation. On either side of a keyword, it may exceed the template by a quarter of the
    template's length plus two words. Its `start` and `end` are UTF-8 byte offsets. Overlaps are
    resolved by highest score (aligned minus missing words), then shortest span, then earliest start.

    Texts with no match, including null or empty ones, get a null license and a coverage of 0.
    Rows are scanned independently, so duplicates are preserved. Other columns pass through unless
    an output column has the same name. No shuffle is required.
    """
    scanner = LicenseScanner(templates, min_coverage)

    def scan_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
        return (pa.array(scanner.scan(texts), pa.list_(_MATCH)) for texts in batches)

    return_type = "array<struct<license string, coverage double, start long, end long>>"
    scanned = wrap_rows(documents).withColumn(
        "matches", map_texts(col("row.text"), scan_batches, return_type)
    )
    best_match = get("matches", 0)
    coverage = coalesce(best_match["coverage"], lit(0.0)).alias("coverage")
    return unwrap_rows(
        scanned, struct(best_match["license"].alias("license"), coverage, "matches")
    )
