"""Heuristic quality filters that separate prose from menus, symbol noise and repetitive text.

The rules are defined as a table of thresholds. They are compiled, along with their metrics, into
one expression of built-in functions: a single projection over the scan, with no shuffle and no
Python on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from spokehouse.functions.columns import ColumnOrName
from spokehouse.llm.columns import (
    WORD_PATTERN,
    scratch_name,
    sanitize_text,
    with_struct_fields,
)


@dataclass(frozen=True)
class Threshold:
    """Bounds on the metric ``measure``, or on its ratio to the metric ``per`` if given.

    Both bounds are inclusive. A ratio with a zero denominator is treated as zero.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = -inf
    at_most: float = inf


BASE_THRESHOLDS = (
    Threshold("length", "n_words", at_least=50),
    Threshold("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
THRESHOLDS = BASE_THRESHOLDS + (
    Threshold("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Threshold("symbols", "n_symbols", per="n_words", at_most=0.1),
    Threshold("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Threshold("line_length", "n_words", per="n_lines", at_least=3),
)

# The most frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par au sur pas avec
    de la que el en y los se del las un por con no una su para es al lo
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦]\s"
_REPEAT_WORDS = 3


def evaluate_quality(
    docs: DataFrame,
    text_column: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics, ``failed_rules`` (rule names) and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored. The metrics are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_lines``, ``n_bullet_lines``,
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by a
    trigram that occurs more than once in the text).

    All metrics are zero for null and empty texts. Long texts are processed in full, in O(n log n)
    time. Duplicate rows are evaluated independently, other columns are preserved, and empty input
    returns no rows.
    """
    return with_struct_fields(
        docs, _build_quality_result(text_column, thresholds, stop_words)
    )


def filter_by_quality(
    docs: DataFrame,
    text_column: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    result_column = scratch_name("verdict")
    evaluated = docs.withColumn(
        result_column, _build_quality_result(text_column, thresholds, stop_words)
    )
    return evaluated.filter(col(result_column)["kept"]).drop(result_column)


def _build_quality_result(
    text: ColumnOrName, thresholds: Sequence[Threshold], stop_words: Sequence[str]
) -> Column:
    def split_text(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    def build_metrics_struct(parts: Column) -> Column:
        metrics = _compute_metrics(
            parts["text"], parts["words"], parts["lines"], stop_words
        )
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    def apply_rules(metrics: Column) -> Column:
        rule_names = [
            when(~_passes_threshold(rule, metrics), rule.name) for rule in thresholds
        ]
        failed = array_compact(array(*rule_names).cast("array<string>"))
        return metrics.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    # Each step transforms a single-element array, so its argument is evaluated once however often
    # it is referenced. The final explode stops Catalyst inlining the expression into later filters.
    result = array(sanitize_text(text))
    for step in (split_text, build_metrics_struct, apply_rules):
        result = transform(result, step)
    return explode(result)


def _passes_threshold(rule: Threshold, metrics: Column) -> Column:
    value = metrics[rule.measure]
    if rule.per is not None:
        value = coalesce(try_divide(value, metrics[rule.per]), lit(0.0))
    return value.between(rule.at_least, rule.at_most)


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def is_stop_word(word: Column) -> Column:
        # A length check is much cheaper than lowercasing, and rules out most words.
        is_short = length(word) <= max(map(len, stop_words), default=0)
        return is_short & lower(word).isin(*stop_words)

    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_stop_words": size(F.filter(words, is_stop_word)),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET))),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > _REPEAT_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Integers sort much faster than strings, so each n-gram is first packed into a long, with its
    hash in the high bits and its position in the low bits. Only n-grams that share a hash are then
    sorted and compared as strings.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_REPEAT_WORDS)]

    def pack_ngram(position: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(position)).cast("long"), 32).bitwiseOR(
            position
        )

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("run"), position.alias("place")
        )

    packed_ngrams = transform(sequence(lit(0), size(words) - _REPEAT_WORDS), pack_ngram)
    candidates = _filter_to_duplicates(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    starts = _filter_to_duplicates(
        transform(candidates, unpack_ngram), lambda entry: entry["run"]
    )["place"]
    covered = transform(
        starts, lambda start: sequence(start, start + _REPEAT_WORDS - 1)
    )
    return size(array_distinct(flatten(covered)))


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return transform(array(sort_array(entries)), filter_sorted)[0]
