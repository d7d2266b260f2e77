"""Text statistics computed using only built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
NON_LETTER = r"[^\p{L}\p{M}\x20\x09-\x0D]"
WINDOW_WORDS = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_echoes",
)


def text_statistics(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute ``(*keep, *COUNT_COLUMNS)`` from a non-null ``text`` column.

    All counts are zero for an empty text.

    - ``n_words`` counts words split on ASCII whitespace; ``word_chars`` counts their code points.
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters`` count characters of those classes.
    - ``n_lines`` counts non-blank lines; ``n_dup_lines`` counts those that repeat an earlier line.
    - ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    - ``n_echoes`` counts words identical to the preceding word.
    """
    tokenized = df.select(
        *keep,
        "text",
        F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(CAPITAL)),
        "n_non_letters": F.regexp_count("text", F.lit(NON_LETTER)),
        "n_echoes": F.expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
    }
    return tokenized.select(
        *keep, *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A cheap hash check rules out most texts; windows are compared exactly only for the rest.
    """
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(_window_hashes(words))) == F.size(words), 0)
        .otherwise(_let(_repeated_window_starts(words), _count_covered_words))
    )


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by repeatedly doubling the window width."""

    def double_width(hashes: Column, width: int) -> Column:
        return F.zip_with(
            hashes,
            F.slice(hashes, width + 1, F.size(hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while 2 * width <= WINDOW_WORDS:
        hashes = _let(hashes, lambda bound: double_width(bound, width))
        width *= 2
    return hashes


def _repeated_window_starts(words: Column) -> Column:
    """Return the start positions of repeated windows in ascending order.

    Duplicates are found by sorting the windows and comparing adjacent ones.
    """

    def window_at(start: Column) -> Column:
        phrase = F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (
                window["phrase"] == F.get(sorted_windows, i - 1)["phrase"]
            )
            | (window["phrase"] == F.get(sorted_windows, i + 1)["phrase"]),
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1), window_at
    )
    return F.sort_array(_let(F.sort_array(windows), find_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, without double-counting overlaps."""
    span_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(span_lengths, F.lit(0), lambda acc, n: acc + n)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
