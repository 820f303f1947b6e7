"""Heuristic quality rules: a table of thresholds, compiled into one Spark projection.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. They are built-in
expressions over the whole text, so evaluation is a single scan with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, array_sum
from tillhouse.llm.words import WORD_PATTERN

REPEAT_WINDOW = 8


class QualityRule(NamedTuple):
    """A document passes if ``count``, or ``count / per``, is within the inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


DEFAULT_RULES = (
    QualityRule("length", "n_words", low=20, high=100_000),
    QualityRule("word_length", "word_chars", "n_words", low=3, high=10),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("stop_words", "n_stop_words", "n_words", low=0.04),
    QualityRule("repeated_words", "n_repeat_words", "n_words", high=0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with as was on be by this are have from "
    "der die das und ist nicht zu den von mit sich auf ein eine im "
    "le la les de des du et un une est que qui dans pour sur par au en "
    "el los las del y una es no se por con para"
).split()

_SYMBOL = "[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦]\s"
_ELLIPSES = "...", "…"


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct with the counts for ``text``, ``failed_rules`` and ``kept``.

    A null text is treated as empty, and a ratio with a zero denominator as 0. Bounds are inclusive.
    Rows are evaluated independently, so duplicates are preserved, no other column is read and empty
    input returns an empty result. An existing ``quality`` column is replaced.
    """

    def apply_rules(counts: Column) -> Column:
        violations = (F.when(_violates_rule(rule, counts), rule.name) for rule in rules)
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return docs.withColumn(
        "quality", let(text_counts(F.col("text"), stop_words), apply_rules)
    )


def text_counts(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of all the counts that a rule can reference.

    Lines are split on line feeds, and only those containing a word are counted. ``n_dup_lines``
    counts lines equal to an earlier line. ``n_repeat_words`` counts words covered by an 8-gram that
    occurs more than once. Stop words match in lower case or capitalised, so upper-case text has
    almost none.
    """
    text = F.coalesce(text, F.lit(""))
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return F.rtrim(line).endswith(_ELLIPSES[0]) | F.rtrim(line).endswith(
            _ELLIPSES[1]
        )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = counts[rule.count]
    if rule.per:
        value = F.coalesce(F.try_divide(value, counts[rule.per]), F.lit(0.0))
    return (value < F.lit(rule.low)) | (value > F.lit(rule.high))


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_words_in_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda text, index: F.struct(text.alias("text"), index.alias("at"))
        )
        count = let(
            let(F.sort_array(indexed), _find_repeat_starts), _count_covered_words
        )
        return F.when(F.size(F.array_distinct(ngrams)) < F.size(ngrams), count)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_words_in_repeats)),
        F.lit(0),
    )


def _find_repeat_starts(ordered: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ordered, index - 1)
        next_ngram = F.get(ordered, index + 1)
        return (ngram["text"] == prev_ngram["text"]) | (
            ngram["text"] == next_ngram["text"]
        )

    return F.sort_array(F.filter(ordered, is_repeated)["at"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return array_sum(F.transform(starts, count_newly_covered))
