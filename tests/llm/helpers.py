"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.plans.sizing import create_local_df

# Synthetic edge cases for tokenization, case folding, Unicode handling and quoting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS ",
    "ÉCOLE école école İ ß ΟΔΟΣ J̌ ́x",
    "no break em\u0085next\x1cunit line\r\nbreaks\n\n\nhere",
    "日本語のテキスト 😀😀 \U0001f9d1‍\U0001f680 � \x00 nul",
    "it's they'LL 'quoted' a.b,c;d 12.50 x<|endoftext|>y <s> </s> ▁ ▁▁a ≠",
    " " * 40 + "indented" + " " * 17,
]
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "fingerprint row_key salt words lines n_words origin cohort kept distance block shard n count"
    " labels chances term key digest original held_out length ids with.dot"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate synthetic sentences with a skewed word distribution, three per line."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, range(20, 0, -1), k=rng.randint(1, 3)))
        separator = ".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " "
        words.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(words).strip()


LONG_TEXT = generate_text(60_000, seed=99)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples.

    Bare texts use their list index as ``doc_id``.
    """
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows_with_ids]
    return create_local_df(
        spark, padded, "doc_id bigint, text string, lang string, source string"
    )


def make_edge_case_rows(texts: list) -> list[tuple]:
    """Return ``(doc_id, text)`` rows for ``texts`` followed by edge cases.

    Appends ``EDGE_CASE_TEXTS``, ``LONG_TEXT``, a duplicate row and two rows with null IDs.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, LONG_TEXT]))
    return [*rows, rows[0], (None, generate_text(30, seed=77)), (None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect ``df`` and count the occurrences of each row, converting lists to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )
