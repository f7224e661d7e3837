"""Document quality filtering with a short-circuiting rule cascade, using only built-in DataFrame functions.

A document is rejected if it fails any rule, so rule order affects the cost but not which documents pass. Each rule is
timed on a sample, and the rules then run in descending order of rejections per second, stopping at the first failure.

Words are delimited by ASCII whitespace. Lines end at line feeds and are only counted if they contain a word.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barloom.columns import ColumnNames
from barloom.llm.tables import coalesce_text
from barloom.operators.reshape import evaluate_once
from barloom.session import truncate_lineage

Measures = Mapping[str, Column]

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITHOUT_LETTER = (
    r"(?:^|[\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
)
_SYMBOL = r"[#*$%&|<>]"
_SAMPLE_PARTITIONS = 4


@dataclass(frozen=True)
class QualityRule:
    """A named predicate. ``rejects`` receives ``text`` and the ``text_measures``; a null result counts as false."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its runtime on the sample and its rejection rate among the rows that reach it."""

    rule: QualityRule
    seconds: float
    rejection: float


BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
    ),
)
# The word and line thresholds follow Rae et al. (2021). The symbol threshold is looser because more characters count
# as symbols. The minimum duplicate line count keeps a repeated heading from rejecting a text with a few long lines.
RULES = (
    *BASE_RULES,
    QualityRule(
        "odd_word_length",
        lambda m: ~m["word_chars"].between(3 * m["n_words"], 10 * m["n_words"]),
    ),
    QualityRule("many_symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    QualityRule(
        "few_letters", lambda m: 100 * m["n_letterless_words"] > 20 * m["n_words"]
    ),
    QualityRule(
        "repeated_lines",
        lambda m: (100 * m["n_dup_lines"] > 30 * m["n_lines"])
        & (m["n_dup_lines"] >= 5),
    ),
    QualityRule(
        "cut_off_lines", lambda m: 100 * m["n_ellipsis_lines"] > 30 * m["n_lines"]
    ),
    QualityRule("bullet_list", lambda m: 100 * m["n_bullet_lines"] > 90 * m["n_lines"]),
)


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Build count expressions for a text and its words. They are independent, so a rule only computes those it uses."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    measures = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_letterless_words": regexp_count(text, lit(_WORD_WITHOUT_LETTER)),
        "n_repeat_words": _evaluate_once(words, _count_words_in_repeated_trigrams),
        "n_lines": size(lines),
        "n_dup_lines": _evaluate_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_ellipsis_lines": regexp_count(text, lit(r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)")),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^[ \t]*+[-*•]"))
        ),
    }
    return {name: measure.cast("long") for name, measure in measures.items()}


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: ColumnNames = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Order ``rules`` by rejection rate per unit cost on a random sample of about ``sample_rows`` documents.

    Rules overlap, so each step greedily picks the rule that rejects the most remaining rows per second. The words and
    the measures in ``report`` are computed for every document anyway, so they do not count towards a rule's cost.
    """
    if not rules:
        return []
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df = _with_measures(
        docs.select("text").sample(fraction=fraction, seed=0), report
    )
    # Use few partitions so that task startup overhead does not dominate the timings.
    sample_df = truncate_lineage(sample_df.repartition(_SAMPLE_PARTITIONS))
    predicates = [_first_failed_rule([rule], report).isNotNull() for rule in rules]
    # Count rows per combination of rule outcomes. This pass also warms up the code that is timed next.
    outcome_counts = sample_df.groupBy(array(*predicates)).count().collect()
    baseline = min(
        _time_evaluation(sample_df, _first_failed_rule([], report)) for _ in range(2)
    )
    costs = {
        i: max(_time_evaluation(sample_df, predicate) - baseline, baseline / 10)
        for i, predicate in enumerate(predicates)
    }

    steps = []
    while costs:
        n_remaining = max(sum(count for _, count in outcome_counts), 1)
        rejection_rates = {
            i: sum(count for rejected, count in outcome_counts if rejected[i])
            / n_remaining
            for i in costs
        }
        _, seconds, best_idx = min(
            (-rejection_rates[i] / cost, cost, i) for i, cost in costs.items()
        )
        steps.append(CascadeStep(rules[best_idx], seconds, rejection_rates[best_idx]))
        outcome_counts = [
            (rejected, count)
            for rejected, count in outcome_counts
            if not rejected[best_idx]
        ]
        del costs[best_idx]
    return steps


def run_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: ColumnNames = ()
) -> DataFrame:
    """Apply ``rules`` in the given order, adding the same columns as ``evaluate_quality``."""

    def evaluate_rules(words: Column) -> Column:
        measures = text_measures(coalesce_text(), words)

        def with_rejection_reason(report_struct: Column) -> Column:
            resolved_measures = measures | {
                name: report_struct[name] for name in report
            }
            return report_struct.withField(
                "rejected_by", _rejection_reason(rules, resolved_measures)
            )

        return _evaluate_once(
            struct(*(measures[name].alias(name) for name in report)),
            with_rejection_reason,
        )

    # Evaluate the reported measures and the rules in one expression so that the text is only split into words once.
    output_cols = [*report, "rejected_by"]
    struct_df = docs.withColumn(
        output_cols[0], evaluate_once(_evaluate_once(_words(), evaluate_rules))
    )
    evaluated_df = struct_df.withColumns(
        {name: col(output_cols[0])[name] for name in output_cols}
    )
    return evaluated_df.withColumn("kept", isnull("rejected_by"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: ColumnNames = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add the measures named in ``report``, the first failed rule as ``rejected_by``, and a ``kept`` flag to ``docs``.

    ``docs`` is not shuffled, and only ``rejected_by`` can differ between runs. Each row is evaluated on its full
    ``text`` alone, so duplicate rows and rows with nulls in other columns are preserved, and empty input gives empty
    output. Null text is treated as empty and rejected as too short. A measure exactly at its threshold passes. Added
    columns overwrite existing columns of the same name.
    """
    return run_cascade(
        docs,
        [step.rule for step in plan_cascade(docs, rules, report, sample_rows)],
        report,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` would mark as kept, with their columns unchanged."""
    steps = plan_cascade(docs, rules, sample_rows=sample_rows)
    return docs.filter(_first_failed_rule([step.rule for step in steps], ()).isNull())


def _words() -> Column:
    return regexp_extract_all(coalesce_text(), lit(_WORD), 0)


def _with_measures(docs: DataFrame, report: ColumnNames) -> DataFrame:
    measures = text_measures(coalesce_text(), _words())
    return docs.withColumns({name: measures[name] for name in report})


def _first_failed_rule(rules: Sequence[QualityRule], report: ColumnNames) -> Column:
    """Return the name of the first rule that rejects a row, or null. All rules share one array of words."""
    precomputed = {name: col(name) for name in report}
    return _evaluate_once(
        _words(),
        lambda words: _rejection_reason(
            rules, text_measures(coalesce_text(), words) | precomputed
        ),
    )


def _rejection_reason(rules: Sequence[QualityRule], measures: Measures) -> Column:
    measures = {"text": coalesce_text(), **measures}
    return coalesce(
        *(when(rule.rejects(measures), rule.name) for rule in rules),
        lit(None).cast("string")
    )


def _time_evaluation(sample_df: DataFrame, expr: Column) -> float:
    writer = sample_df.select(expr.alias("verdict")).write.format("noop").mode("append")
    start = time.perf_counter()
    writer.save()
    return time.perf_counter() - start


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), func)[0]


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting the trigram hashes makes duplicates adjacent."""

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["hash"].isin(
                get(trigrams, i - 1)["hash"], get(trigrams, i + 1)["hash"]
            )

        return sort_array(F.filter(trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        trigrams = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(trigrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    starts = sequence(lit(0), size(words) - 3)
    hashes = transform(starts, lambda i: xxhash64(words[i], words[i + 1], words[i + 2]))
    return when(
        size(words) > 3, _evaluate_once(hashes, count_repeated_words)
    ).otherwise(0)
