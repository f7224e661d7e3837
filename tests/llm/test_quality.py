"""Tests for the quality cascade against SQL and Python references, hand-computed metrics and sample labels."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    aggregate,
    assert_true,
    isnotnull,
    length,
    lit,
    md5,
    sequence,
)

from barloom.llm.definitions import QUALITY_REPORT
from barloom.llm.quality import (
    RULES,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
    run_cascade,
)
from barloom.llm.queries import QUALITY_MEASURES, quality_report
from barloom.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    write_corpus_tables,
    make_documents_df,
    make_text,
    collect_sorted_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

LINES = [make_text(seed, 12) for seed in range(10)]
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_DOCS = {
    "too_short": make_text(1, 49),
    "repeated_phrases": " ".join([make_text(2, 30)] * 3),
    "odd_word_length": make_text(3, 400)
    .replace(" b", "\t")
    .replace(" d", "\t")
    .replace(" f", "\t")
    .replace(" ", ""),
    "many_symbols": make_text(4).replace(" ", "# "),
    "few_letters": make_text(5, 60)
    + "".join(f" {number}" for number in range(1000, 1030)),
    "repeated_lines": "\nHome\n".join(LINES),
    "cut_off_lines": "...\n".join(LINES),
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
}


@pytest.mark.usefixtures("without_python")
def test_report_on_sample_matches_sql_and_labels(spark, sample_dir):
    report = quality_report(spark, sample_dir).toArrow()
    assert_same_rows(
        report,
        run_duckdb_query(
            QUALITY_REPORT, documents=read_corpus_table(spark, sample_dir, "documents")
        ),
    )
    labelled = report.join(
        read_corpus_table(spark, sample_dir, "labels").toArrow(), "doc_id"
    ).to_pandas()
    pass_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_report_on_edge_case_texts_matches_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_DOCS.values(),
        make_text(6, 50),
        make_text(7, 60_000),
        "again " * 50_000,
        "x" * 300_000,
    ]
    folder = write_corpus_tables(
        spark,
        tmp_path,
        documents=[(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    expected = run_duckdb_query(
        QUALITY_REPORT, documents=read_corpus_table(spark, folder, "documents")
    )
    assert_same_rows(quality_report(spark, folder), expected)


def _expected_quality_report(doc_id: int, text: str) -> tuple:
    words = re.findall(r"(?a)\S+", text)
    lines = [line for line in text.split("\n") if re.search(r"(?a)\S", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_words, n_chars, n_symbols = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
    )
    n_duplicate_lines = len(lines) - len(set(lines))
    base_failed = n_words < 50 or len(repeated_positions) > n_words / 2
    violations = [
        not 3 * n_words <= n_chars <= 10 * n_words,
        n_symbols > n_words / 4,
        sum(not any(map(str.isalpha, word)) for word in words) > n_words / 5,
        n_duplicate_lines >= 5 and 10 * n_duplicate_lines > 3 * len(lines),
        10 * sum(line.rstrip(" \t\r").endswith(("...", "…")) for line in lines)
        > 3 * len(lines),
        10 * sum(line.lstrip(" \t")[0] in "-*•" for line in lines) > 9 * len(lines),
    ]
    return (
        doc_id,
        n_words,
        n_chars,
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
        not base_failed and not any(violations),
    )


def test_report_matches_python_reference_and_splits_each_text_once(
    spark, sample_dir, tmp_path
):
    sample_texts = (
        read_corpus_table(spark, sample_dir, "documents").toArrow()["text"].to_pylist()
    )
    texts = [*EDGE_CASE_TEXTS, *LOW_QUALITY_DOCS.values(), *sample_texts]
    folder = write_corpus_tables(
        spark,
        tmp_path,
        documents=[(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    report = quality_report(spark, folder)
    assert get_physical_plan(report).count(r"[^\x20\x09-\x0D]+, 0)") == 1
    assert collect_sorted_rows(report) == [
        _expected_quality_report(i, text or "") for i, text in enumerate(texts)
    ]


def test_metrics_match_hand_computed_values(spark):
    texts = ["a b c x a b c", "a a a a", "é#\n \né#\n \né# ", "ab c d a bc d", None]
    metrics = run_cascade(
        make_documents_df(spark, enumerate(texts)), [], QUALITY_MEASURES
    ).select("doc_id", *QUALITY_MEASURES)
    assert collect_sorted_rows(metrics) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 6, 3, 1, 0),
        (3, 6, 8, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]])
def test_each_rule_rejects_its_target_document_in_any_order(spark, rules):
    clean_texts = [make_text(8, 50), f"Home\n{make_text(9)}\nHome"]
    result = run_cascade(
        make_documents_df(spark, enumerate([*LOW_QUALITY_DOCS.values(), *clean_texts])),
        rules,
    )
    assert [
        row[1] for row in collect_sorted_rows(result.select("doc_id", "rejected_by"))
    ] == [*LOW_QUALITY_DOCS, None, None]


def test_cascade_short_circuits_after_rejection(spark):
    strict_rule = QualityRule(
        "strict", lambda m: isnotnull(assert_true(m["n_words"] >= 50))
    )
    result = run_cascade(
        make_documents_df(spark, [(1, "short"), (2, make_text(1))]).repartition(2),
        [RULES[0], strict_rule],
    )
    assert collect_sorted_rows(result.select("doc_id", "kept")) == [
        (1, False),
        (2, True),
    ]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def slow_predicate(text):
        digest = aggregate(sequence(lit(1), lit(20_000)), text, lambda acc, _: md5(acc))
        return (length(digest) > 0) & text.startswith("bad")

    rules = [
        QualityRule("slow", lambda m: slow_predicate(m["text"])),
        QualityRule("rare", lambda m: m["text"] == "odd"),
        QualityRule("common", lambda m: m["text"].startswith("bad")),
    ]
    steps = plan_cascade(
        make_documents_df(spark, enumerate(["bad"] * 150 + ["odd"] + ["fine"] * 49)),
        rules,
    )
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("common", 0.75),
        ("rare", 0.02),
        ("slow", 0),
    ]
    assert steps[2].seconds > steps[0].seconds


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    clean_text = make_text(1)
    docs = add_conflicting_columns(
        make_documents_df(
            spark, [(None, clean_text), (1, clean_text), (1, clean_text), (2, None)]
        ),
        "kept rejected_by n_words",
    )
    result = evaluate_quality(docs).select("doc_id", "kept", "n_words")
    assert collect_sorted_rows(result) == [
        (None, True, "extra"),
        (1, True, "extra"),
        (1, True, "extra"),
        (2, False, "extra"),
    ]
    assert collect_sorted_rows(drop_low_quality(docs)) == collect_sorted_rows(docs)[:3]


def test_empty_table(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
