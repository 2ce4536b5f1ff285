"""Tests for mixing sources according to a curriculum schedule."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from marketloom.llm import queries
from marketloom.llm.curriculum import (
    Curriculum,
    schedule_by_source,
    mix_documents,
    plan_mix,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, read_stored_rows, split_words


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets, remaining = {}, sum(sizes.values())
    while weights:
        shares = {
            s: Fraction(remaining * w, sum(weights.values()))
            for s, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_valid_plan(plan: list, rows: list[tuple]) -> None:
    sizes = defaultdict(list)
    for _, text, source in rows:
        sizes[source].append(len(split_words(text)))
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    expected = [
        (i, len(split_words(t)), sum(sizes[s]), float(targets[s])) for i, t, s in rows
    ]
    assert_rows_equal((row[:4] for row in plan), expected)
    for source, target in targets.items():
        sampled_words = sum(row.taken for row in plan if row.source == source)
        assert abs(sampled_words - target) <= max(sizes[source]) / 2
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in plan)
    first_positions = [
        row.positions[0] if row.positions else float("inf") for row in plan
    ]
    assert first_positions == sorted(first_positions)


def make_ten_word_documents(spark, source_expr: str):
    text_expr = "repeat(concat(id, ' '), 10) AS text"
    return spark.range(4000).selectExpr(
        "id AS doc_id", text_expr, f"{source_expr} AS source"
    )


def test_plan_meets_targets_and_is_deterministic(spark, small_dir):
    plan = queries.source_mix(spark, small_dir).collect()
    assert_valid_plan(
        plan, read_stored_rows(small_dir, "documents", "doc_id", "text", "source")
    )
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source] += row.taken
    assert all(
        sampled_words[row.source] == pytest.approx(row.target, rel=0.01) for row in plan
    )
    repartitioned_df = queries.read_table(spark, small_dir, "documents").repartition(5)
    assert plan_mix(repartitioned_df).collect() == plan


def test_handles_edge_case_rows_and_capped_sources(odd_docs):
    plan = plan_mix(odd_docs).collect()
    assert_valid_plan(plan, make_edge_case_documents())
    mixed_df = mix_documents(odd_docs)
    assert mixed_df.dtypes == odd_docs.dtypes
    sample_counts = Counter(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    )
    assert sample_counts == Counter(
        (row.doc_id, row.size) for row in plan for _ in row.positions
    )


def test_source_share_follows_schedule(spark):
    docs_df = make_ten_word_documents(spark, "IF(id % 4 = 0, NULL, 'web')")
    curriculum = Curriculum(schedule_by_source({None: [0, 1, 0]}, others=[1, 0, 1]))
    mixed = mix_documents(docs_df, curriculum, position_column="position").collect()
    assert len(mixed) == 4000
    assert all(abs(row.position - 10 * index) <= 20 for index, row in enumerate(mixed))
    deciles = [mixed[start : start + 400] for start in range(0, 4000, 400)]
    shares = [sum(row.source is None for row in decile) / 400 for decile in deciles]
    assert shares == pytest.approx(
        [0.1, 0.3, 0.5, 0.7, 0.9, 0.9, 0.7, 0.5, 0.3, 0.1], abs=0.01
    )
    assert set(Counter(row.doc_id for row in mixed if row.source is None).values()) == {
        2
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_shorter_document_fills_remaining_budget(spark, seed):
    text_expr = "repeat('word ', IF(id = 0, 400, 1000)) AS text"
    docs_df = spark.range(21).selectExpr("id AS doc_id", text_expr, "'web' AS source")
    plan_df = plan_mix(docs_df, Curriculum(budget=3400 / 20_400, seed=seed))
    assert sum(row.taken for row in plan_df.collect()) == 3400


@pytest.mark.parametrize("budget", [0.3, 0.7, 1.7])
def test_meets_targets_with_skewed_document_sizes(spark, budget):
    """One document holds 6000 of each source's 10,000 words, at varying sampling positions."""
    text_expr = "repeat('word ', IF(id < 12, 6000, 100)) AS text"
    docs_df = spark.range(12 * 41).selectExpr(
        "id AS doc_id", text_expr, "string(id % 12) AS source"
    )
    plan_df = plan_mix(docs_df, Curriculum(schedule_by_source({}, [1, 1]), budget))
    source_totals = plan_df.groupBy("source").sum("taken").collect()
    assert [num_words for _, num_words in source_totals] == [
        round(budget * 10_000)
    ] * 12


def test_excess_budget_respects_epoch_cap_and_zero_weight(spark):
    docs_df = make_ten_word_documents(spark, "IF(id < 1000, 'muted', 'web')")
    curriculum = Curriculum(
        schedule_by_source({"muted": [0, 0]}, [1, 1]), budget=9.0, max_epochs=2
    )
    plan_df = (
        plan_mix(docs_df, curriculum).select("source", "target", "taken").distinct()
    )
    assert_rows_equal(plan_df.collect(), [("muted", 0.0, 0), ("web", 60_000.0, 20)])


def test_rejects_mismatched_schedule_lengths():
    with pytest.raises(ValueError, match="equally many"):
        schedule_by_source({"web": [1, 2, 3]}, others=[1, 1])


def test_handles_empty_input_and_null_text(no_docs, odd_docs):
    assert plan_mix(no_docs).collect() == []
    (null_text_row,) = plan_mix(odd_docs.filter("doc_id = 3")).collect()
    assert null_text_row[:5] == (3, 0, 0, 0, 0)
