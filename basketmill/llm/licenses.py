"""License detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the identifiers of the known
license sentences they contain. The identifier sequence is then matched against ordered rules.
Patterns and rules are defined in ``license_rules``. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketmill.llm import batches
from basketmill.llm.documents import select_texts
from basketmill.llm.license_rules import (
    CLAUSES,
    ADDITIONAL_GRANT,
    GRANT,
    KEYWORDS,
    LEGAL_WORDS,
    NAMES,
    NEGATION,
    RULES,
    TITLES,
)

FINDINGS_SCHEMA = (
    "licenses array<string>, spans array<struct<license: string, start: bigint, end: bigint>>, "
    "sentence_ids array<string>, n_unknown int"
)
UNKNOWN = "unknown"

_PROSE = "prose"
_GAP = "..."
_KEYWORD = re.compile(KEYWORDS, re.IGNORECASE)
# Single line breaks do not end a sentence, since notices are often wrapped in comments. Sentences
# end at terminal punctuation, a line without words, or the end of a tag line like "License: MIT".
_SENTENCE_END = re.compile(
    r"[.!?](?<!\bv\.)(?<!\bver\.)(?<!\binc\.)(?<!\bltd\.)[\"')]*(?=\s)"
    r"|\n[^\w\n]*(?=\n)"
    r"|:(?:(?<=licen[cs]e:)|(?<=identifier:))[^\n]*",
    re.IGNORECASE,
)


class Sentence(NamedTuple):
    identifier: str
    start: int
    end: int


class LicenseScanner:
    """Detect licenses using ``rules``, each compiled to a regex over sentence symbols."""

    def __init__(self, rules: Sequence[tuple[str, str]] = RULES):
        self.identifiers = [*CLAUSES, *(f"under-{name}" for name in NAMES)]
        clauses, names = (
            "|".join(f"({p})" for p in patterns.values())
            for patterns in (CLAUSES, NAMES)
        )
        self.known = re.compile(rf"\b(?:{clauses}|{GRANT}(?:{names}))\b")
        self.further = re.compile(rf"{ADDITIONAL_GRANT}(?:{names})\b")
        alphabet = [*self.identifiers, UNKNOWN, _PROSE]
        self.symbols = {name: chr(0x100 + i) for i, name in enumerate(alphabet)}
        self.symbols[_GAP] = f"[^ {''.join(self.symbols[title] for title in TITLES)}]*?"
        self.rules = [(name, self._compile(rule)) for name, rule in rules]

    def scan(self, text: str) -> dict:
        sentences = list(self.sentences(text))
        sequence = "".join(self.symbols[s.identifier] for s in sentences)
        spans = []
        for name, rule in self.rules:

            def consume_match(match: re.Match) -> str:
                start = sentences[match.start()].start
                end = sentences[match.end() - 1].end
                spans.append({"license": name, "start": start, "end": end})
                return " " * len(match[0])

            sequence = rule.sub(consume_match, sequence)
        sentence_ids = [s.identifier for s in sentences if s.identifier != _PROSE]
        return {
            "licenses": sorted({span["license"] for span in spans}),
            "spans": sorted(spans, key=lambda span: (span["start"], span["license"])),
            "sentence_ids": sentence_ids,
            "n_unknown": sentence_ids.count(UNKNOWN),
        }

    def sentences(self, text: str) -> Iterator[Sentence]:
        """Yield tagged sentences in order, skipping fragments without words, like list numbers."""
        start = 0
        for end in [
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]:
            raw = text[start:end]
            span_start, span_end = end - len(raw.lstrip()), start + len(raw.rstrip())
            yield from (
                Sentence(name, span_start, span_end) for name in self._identify(raw)
            )
            start = end

    def _identify(self, raw: str) -> list[str]:
        if not _KEYWORD.search(raw):
            return [_PROSE] if re.search(r"[^\W\d]{2}", raw) else []
        sentence, sentence_ids = normalise(raw), []
        for match in self.known.finditer(sentence):
            if match.lastindex <= len(CLAUSES):
                sentence_ids.append(self.identifiers[match.lastindex - 1])
            elif not re.search(
                NEGATION, sentence[max(0, match.start() - 40) : match.start()]
            ):
                sentence_ids += self._granted(match)
        return sentence_ids or [UNKNOWN if re.search(LEGAL_WORDS, sentence) else _PROSE]

    def _granted(self, match: re.Match) -> Iterator[str]:
        """Yield the identifiers of the granted license and any others listed after it."""
        yield self.identifiers[match.lastindex - 1]
        while match := self.further.match(match.string, match.end()):
            yield self.identifiers[len(CLAUSES) + match.lastindex - 1]

    def _compile(self, rule: str) -> re.Pattern:
        tokens = [
            re.fullmatch(r"(.+?)([?*]?)", token).groups() for token in rule.split()
        ]
        if unknown := [name for name, _ in tokens if name not in self.symbols]:
            raise ValueError(f"a rule names the unknown sentences {unknown}")
        if all(quantifier or name == _GAP for name, quantifier in tokens):
            raise ValueError(f"the rule {rule!r} requires no sentence")
        # Match a leading repeated sentence only from the start of its run to keep matching linear.
        lookbehind = f"(?<!{self.symbols[tokens[0][0]]})" if tokens[0][1] == "*" else ""
        return re.compile(
            lookbehind
            + "".join(self.symbols[name] + quantifier for name, quantifier in tokens)
        )


def normalise(sentence: str) -> str:
    """Normalise a sentence to lowercase words and version numbers separated by single spaces."""
    canonical = re.sub(r"\b(lizenz|licencia)\b", "license", sentence.lower())
    canonical = canonical.replace("©", " copyright ").replace("licenc", "licens")
    return " ".join(re.findall(r"[^\W_]+(?:(?<=\d)\.\d+)*", canonical))


def scan_licenses(
    docs: DataFrame, rules: Sequence[tuple[str, str]] = RULES
) -> DataFrame:
    """Scan each document for licenses, returning ``doc_id`` and the ``FINDINGS_SCHEMA`` columns.

    ``licenses`` lists the distinct licenses in ascending order. ``spans`` locates each statement
    by zero-based, end-exclusive code point offsets. ``sentence_ids`` lists the legal sentences in
    order, and ``n_unknown`` counts the unrecognised ones. Texts without legal sentences get empty
    lists. A multi-license sentence such as "MIT OR Apache-2.0" produces one span per license.
    """
    scanner = LicenseScanner(rules)
    schema = StructType.fromDDL(FINDINGS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            has_keyword = pc.match_substring_regex(
                batch["text"], KEYWORDS, ignore_case=True
            )
            candidates = ["", *batch["text"].filter(has_keyword).to_pylist()]
            findings = pa.RecordBatch.from_pylist(
                list(map(scanner.scan, candidates)), arrow_schema
            )
            mask = has_keyword.to_numpy(zero_copy_only=False)
            yield findings.take(np.cumsum(mask) * mask).add_column(
                0, "doc_id", batch["doc_id"]
            )

    return select_texts(docs).mapInArrow(
        scan_batches, f"doc_id bigint, {FINDINGS_SCHEMA}"
    )
