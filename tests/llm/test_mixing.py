"""Test source mixing against hand-computed targets and expected inclusion probabilities."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopwatch.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.support import make_df, collect_rows

SCHEMA = "doc_id long, text string, source string"


def make_weights(spark, **weights):
    return make_df(spark, "source string, weight double", weights.items())


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark,
        SCHEMA,
        [(0, "", name) for name in ("b", None, "é", "B", "a10", "a2", "b")],
    )
    assert dict(assign_round_robin_weights(docs, (3, 1, 2)).collect()) == {
        "B": 3,
        "a10": 1,
        "a2": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Uncapped, source a would get 750 of the 1,500 words. Once a is capped, c would get 867 of the remaining 1,300.
    sources = ["a"] * 10 + ["b"] * 60 + ["c"] * 30
    docs = make_df(
        spark,
        SCHEMA,
        [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)],
    )
    weights = make_weights(spark, a=3, b=1, c=2)

    def summarize_plan(budget):
        by_source = plan_mix(docs, weights, budget).groupBy(
            "source", "source_size", "target"
        )
        return collect_rows(by_source.agg(F.sum(F.col("size") * F.col("copies"))))

    assert summarize_plan(1.5) == [
        ("a", 100, 200, 200),
        ("b", 600, 700, 700),
        ("c", 300, 600, 600),
    ]
    assert summarize_plan(9) == [
        ("a", 100, 200, 200),
        ("b", 600, 1200, 1200),
        ("c", 300, 600, 600),
    ]


@pytest.mark.parametrize("budget", [0.3, 0.999, 1.5])
def test_plan_is_deterministic_and_within_half_a_document_of_targets(spark, budget):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 200), rng.choice("aaabcd"))
        for doc_id in range(1500)
    ]
    docs = make_df(spark, SCHEMA, rows)
    weights = docs.groupBy("source").agg(F.sum(F.length("text")).alias("weight"))
    plan_rows = collect_rows(plan_mix(docs, weights, budget).drop("text"))
    assert plan_rows == collect_rows(
        plan_mix(docs.repartition(7), weights, budget).drop("text")
    )
    sampled_words = Counter()
    for _, source, size, _, target, copies in plan_rows:
        assert copies in (int(budget), int(budget) + 1)
        sampled_words[source, target] += size * copies
    assert all(
        abs(n_words - target) <= 100 for (_, target), n_words in sampled_words.items()
    )


def test_inclusion_probability_is_proportional_to_priority_and_capped_at_one(spark):
    # With a 50% word budget, the top third is always included and the remaining budget is split 1:4.
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'one two' AS text", "'a' AS source"
    )
    priority = F.lit([1, 4, 100])[(F.col("doc_id") % 3).cast("int")]
    plan_df = plan_mix(docs, make_weights(spark, a=1), 0.5, priority=priority)
    low, middle, high = (
        row[1] for row in collect_rows(plan_df.groupBy(priority).avg("copies"))
    )
    assert (low, middle, high) == (
        pytest.approx(0.1, abs=0.01),
        pytest.approx(0.4, abs=0.01),
        1,
    )
    assert low + middle == pytest.approx(0.5, abs=1e-9)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", "blank"), (None, "x y", None)]
    rows += [(4, "x y", "a")] * 2 + [(5, "w " * 300_000, "a"), (6, "x", "unweighted")]
    docs = make_df(spark, SCHEMA, rows).selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("size", "plan", "words", "original", "copies")
        ),
    )
    weights = make_df(
        spark, "source string, weight double", [("a", 1), (None, 1), ("blank", 1)]
    )
    plan_df = plan_mix(docs, weights, budget=3)
    assert collect_rows(
        plan_df, "doc_id", "size", "source_size", "target", "copies"
    ) == [
        (None, 2, 2, 4, 2),
        *[(doc_id, 0, 300_002, 600_004, 0) for doc_id in (1, 2)],
        (3, 0, 0, 0, 0),
        *[(4, 1, 300_002, 600_004, 2)] * 2,
        (5, 300_000, 300_002, 600_004, 2),
        (6, 1, 1, 0, 0),
    ]
    mixed_df = mix_sources(docs, weights, budget=3)
    assert mixed_df.columns == docs.columns
    expected_ids = [None, None, 4, 4, 4, 4, 5, 5]
    assert collect_rows(mixed_df, "doc_id", "copies") == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_handles_empty_input_and_avoids_python_udfs_and_hash_partitioning(
    spark, capsys
):
    empty_df = make_df(spark, SCHEMA, [])
    assert (
        mix_sources(empty_df, assign_round_robin_weights(empty_df, [1])).collect() == []
    )
    mix_sources(
        make_df(spark, SCHEMA, [(1, "x", "a")]), make_weights(spark, a=1)
    ).explain()
    assert not re.search(
        "Python|Pandas|InArrow|hashpartitioning", capsys.readouterr().out
    )
