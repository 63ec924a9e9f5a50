from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true, lit

from moundworks.llm import queries
from moundworks.llm.definitions import RULE_VERDICTS_SQL
from moundworks.llm.quality_rules import (
    BASE_RULES,
    WEB_RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_runs_in_the_jvm,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    rows,
    with_conflicting_columns,
)

REPORT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases_with_conflicting_columns(spark):
    rng = random.Random(4)
    fragments = ["a", "b", "a1", "1", "é#", "\x01", " ", " ", " ", "\n", "\r\n"]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate("".join(rng.choices(fragments, k=size)) for size in range(200)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, documents), "n_words kept rejected_by readings"
    )
    result_df = apply_cascade(
        docs_df,
        plan_cascade(docs_df, report=REPORT_COLUMNS, sample_rows=50),
        REPORT_COLUMNS,
    )
    assert rows(result_df.select("doc_id", *REPORT_COLUMNS)) == Counter(
        (doc_id, *measures(text)) for doc_id, text in documents
    )


def test_rules_reject_expected_documents_and_keep_prose_in_any_order(spark):
    words = generate_prose("junk", 120).split()
    # Deliberately corrupted text, keyed by the rule that should reject it.
    corrupted_texts = {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:40] * 3),
        "odd_word_length": " ".join(word * 5 for word in words),
        "many_symbols": " ".join(f"{word}$" for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "repeated_lines": " ".join(words) + "\nShare" * 9,
        "teasers": "...\n".join(words),
    }
    clean_texts = [generate_prose(lang, 200, lang) for lang in ("en", "de", "fr")]
    docs_df = make_documents_df(
        spark, enumerate([*corrupted_texts.values(), *clean_texts])
    )
    for rules in (WEB_RULES, WEB_RULES[::-1]):
        results = (
            apply_cascade(docs_df, [CascadeStep(rule, 1, 0) for rule in rules])
            .sort("doc_id")
            .collect()
        )
        assert [row.rejected_by for row in results] == [
            *corrupted_texts,
            None,
            None,
            None,
        ]
        assert all(row.kept == (row.rejected_by is None) for row in results)


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, (), lit) for name in ("costly", "cheap", "redundant", "rare")]
    outcome_counts = [
        ((1, 1, 1, 0), 30),
        ((1, 0, 0, 0), 20),
        ((0, 0, 0, 1), 2),
        ((0, 0, 0, 0), 48),
    ]
    steps = order_rules(rules, [1000, 10, 20, 20], outcome_counts)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 30 / 100),
        ("rare", 2 / 70),
        ("costly", 20 / 68),
        ("redundant", 0),
    ]


def test_orders_equally_selective_rules_by_measured_cost(spark):
    docs_df = make_documents_df(
        spark, enumerate(["# " + generate_prose("same", 500) * 3] * 100)
    )
    steps = plan_cascade(
        docs_df,
        [
            BASE_RULES[1],
            Rule("any_symbol", ("n_symbols",), lambda num_symbols: num_symbols > 0),
        ],
    )
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("any_symbol", 1),
        ("repetitive", 0),
    ]
    assert 0 < steps[0].cost < steps[1].cost


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", ("n_words",), lambda num_words: assert_true(num_words >= 50).isNotNull()
    )
    result_df = apply_cascade(
        make_documents_df(spark, [(1, "short"), (2, generate_prose(2))]),
        [CascadeStep(BASE_RULES[0], 1, 0), CascadeStep(raising_rule, 1, 0)],
    )
    assert rows(result_df) == Counter([(1, "too_short", False), (2, None, True)])


def test_empty_input_keeps_all_rules_and_produces_empty_output(spark):
    steps = plan_cascade(make_documents_df(spark, []))
    assert [step.rule for step in steps] == list(WEB_RULES) and apply_cascade(
        make_documents_df(spark, []), steps
    ).isEmpty()


def test_rule_verdicts_query_matches_sql_and_runs_in_jvm_without_shuffle(
    spark, data_dir
):
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    assert_runs_in_the_jvm(verdicts_df)
    assert "Exchange" not in get_executed_plan(verdicts_df)
    assert_same_rows(verdicts_df, run_sql(RULE_VERDICTS_SQL, data_dir))
