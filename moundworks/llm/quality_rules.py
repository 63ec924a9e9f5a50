"""Heuristic quality rules, applied as a short-circuit cascade.

Evaluation stops at the first rule a document violates. Rule order affects the cost but not which
documents are kept, so each rule's cost and rejection rate are profiled on a sample, and the rules
with the most rejections per nanosecond run first. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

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
    flatten,
    java_method,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from moundworks.llm.columns import WORD_CHARACTER, bind, text_or_empty, extract_words

WINDOW_WORDS = 3


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def _count_duplicate_lines(text: Column) -> Column:
    return bind(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_words_in_repeated_windows(text: Column) -> Column:
    """Count the words covered by duplicate n-grams in O(n log n), by sorting so that duplicates are adjacent.

    N-grams are first sorted as longs, with a hash in the high bits and the start position in the low bits.
    Only those with a duplicate hash are then sorted by their words, which makes the count exact.
    """

    def find_duplicates(keys: Column, key_fn: Callable[[Column], Column]) -> Column:
        def find_adjacent_duplicates(sorted_keys: Column) -> Column:
            def pair_if_equal(key: Column, next_key: Column) -> Column:
                return when(key_fn(key) == key_fn(next_key), array(key, next_key))

            return flatten(
                array_compact(
                    zip_with(
                        sorted_keys,
                        F.slice(sorted_keys, 2, size(sorted_keys)),
                        pair_if_equal,
                    )
                )
            )

        return array_distinct(bind(sort_array(keys), find_adjacent_duplicates))

    def count_covered_words(words: Column) -> Column:
        def get_ngram(start: Column) -> Column:
            return F.slice(words, start, WINDOW_WORDS)

        starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
        hash_keys = transform(
            starts,
            lambda start: shiftleft(xxhash64(get_ngram(start)), 32).bitwiseOR(start),
        )
        candidate_starts = transform(
            find_duplicates(hash_keys, lambda key: shiftright(key, 32)),
            lambda key: key.bitwiseAND(2**31 - 1).cast("int"),
        )
        text_keys = transform(
            candidate_starts,
            lambda start: concat_ws(" ", get_ngram(start), start.cast("string")),
        )
        duplicate_starts = transform(
            find_duplicates(
                text_keys, lambda key: substring_index(key, " ", WINDOW_WORDS)
            ),
            lambda key: substring_index(key, " ", -1).cast("int"),
        )
        covered = transform(
            duplicate_starts, lambda start: sequence(start, start + (WINDOW_WORDS - 1))
        )
        return when(
            size(words) > WINDOW_WORDS, size(array_distinct(flatten(covered)))
        ).otherwise(0)

    return bind(extract_words(text), count_covered_words)


def _make_regex_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


# Text metrics available to rules. Words are delimited by ASCII whitespace.
TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: size(extract_words(text)),
    "word_chars": lambda text: length(array_join(extract_words(text), "")),
    "n_symbols": _make_regex_counter(r"[#*$%&|<>]"),
    "n_capitals": _make_regex_counter(r"\p{Lu}"),
    "n_letterless_words": _make_regex_counter(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_ellipsis_lines": _make_regex_counter(r"(?m)(?:\.\.\.|…)$"),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_words_in_repeated_windows,
}


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a text when the `rejects` predicate is true for the named `TEXT_METRICS`."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


# Language-independent rules that any prose should pass.
BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 50),
    Rule(
        "repetitive",
        ("n_repeat_words", "n_words"),
        lambda repeated, words: 100 * repeated > 50 * words,
    ),
)

# Heuristics for menus, markup, spam and teasers, based on the filters of Rae et al. (2021).
WEB_RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda chars, words: ~try_divide(chars, words).between(2, 15),
    ),
    Rule(
        "many_symbols",
        ("n_symbols", "n_words"),
        lambda symbols, words: 100 * symbols > 10 * words,
    ),
    Rule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda uppercase, chars: 100 * uppercase > 50 * chars,
    ),
    Rule(
        "few_letters",
        ("n_letterless_words", "n_words"),
        lambda non_alpha, words: 100 * non_alpha > 30 * words,
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda duplicates, lines: 100 * duplicates > 50 * lines,
    ),
    Rule(
        "teasers",
        ("n_ellipsis_lines", "n_lines"),
        lambda truncated, lines: 100 * truncated > 30 * lines,
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost in nanoseconds per document and its rejection rate among documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = WEB_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Order `rules` by rejections per unit cost, profiled on a random sample of about `sample_rows` documents.

    Metrics in `report` are computed for every document anyway, so they do not count towards a rule's cost.
    """
    sample = docs.sample(fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=42)
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    # Array elements are evaluated in order, so each rule runs between two timestamps.
    trace_columns = [nano_time]
    for rule in rules:
        trace_columns += [
            _violates_rule(rule, report).eqNullSafe(True).cast("long"),
            nano_time,
        ]
    timed = _with_metrics(sample, report).select(
        array(*trace_columns).alias("readings")
    )

    trace = timed["readings"]
    result_indices = range(1, len(trace_columns), 2)
    outcomes = (
        timed.groupBy(array(*(trace[i] for i in result_indices)).alias("broken"))
        .agg(
            F.count("*"),
            array(*(F.sum(trace[i + 1] - trace[i - 1]) for i in result_indices)),
        )
        .collect()
    )
    n_sampled = sum(count for _, count, _ in outcomes)
    costs = [
        sum(elapsed_ns[i] for _, _, elapsed_ns in outcomes) / max(n_sampled, 1)
        for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, [(violations, count) for violations, count, _ in outcomes]
    )


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Sequence[tuple[Sequence[int], int]],
) -> list[CascadeStep]:
    """Greedily order rules by rejections per unit cost among the remaining documents.

    `outcomes` pairs a 0/1 violation flag per rule with the number of documents that violated exactly those rules.
    Counting only the remaining documents avoids crediting a rule for ones that an earlier rule rejected.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(count for violations, count in outcomes if violations[i])
            for i in remaining
        }
        best = max(
            remaining, key=lambda i: (rejections[i] / max(costs[i], 1.0), -costs[i])
        )
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejections[best] / max(sum(count for _, count in outcomes), 1),
            )
        )
        outcomes = [
            (violations, count)
            for violations, count in outcomes
            if not violations[best]
        ]
        remaining.remove(best)
    return steps


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules to each row, returning `doc_id`, the metrics in `report`, `rejected_by` and `kept`.

    `rejected_by` names the first violated rule. Texts are never truncated. Null text is treated as empty,
    with all metrics zero. Rows are evaluated independently without a shuffle, so null ids and duplicate
    rows are preserved and empty input yields empty output. Other columns are ignored.
    """
    violations = [
        when(_violates_rule(step.rule, report), step.rule.name) for step in steps
    ]
    first_violation = coalesce(*violations, lit(None).cast("string"))
    evaluated = _with_metrics(docs, report).select(
        "doc_id", *report, first_violation.alias("rejected_by")
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def _metric_column(name: str) -> Column:
    return TEXT_METRICS[name](text_or_empty()).cast("long")


def _with_metrics(docs: DataFrame, report: Sequence[str]) -> DataFrame:
    return docs.select(
        "doc_id", "text", *(_metric_column(name).alias(name) for name in report)
    )


def _violates_rule(rule: Rule, report: Sequence[str]) -> Column:
    return rule.rejects(
        *(
            col(name) if name in report else _metric_column(name)
            for name in rule.measures
        )
    )
