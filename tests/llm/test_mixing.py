"""Tests for source mixing against a reference that sorts each source and reallocates the budget."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, expr, posexplode

from reelrank.llm import mixing, queries
from reelrank.workspace import summary_frame
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support.plans import get_physical_plan
from tests.support.tables import collect_sorted_rows


def expected_allocations(sizes, weights, budget, max_epochs):
    capped = {}
    while len(capped) < len(sizes):
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if uncapped[s] * scale > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap
    return capped


def test_source_mix_meets_reallocated_targets_and_is_deterministic(
    spark, medium, executed_plans
):
    result = queries.source_mix(spark, medium)
    mix = result.toPandas().set_index("doc_id")
    docs = corpora.read(medium, "documents")
    sizes = [len(text.encode().split()) for text in docs.text]
    assert mix["size"][docs.doc_id].tolist() == sizes

    totals = mix.groupby("source")["size"].sum().to_dict()
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(totals))}
    targets = expected_allocations(totals, weights, 1.5, 2)
    assert mix.source_size.tolist() == mix.source.map(totals).tolist()
    assert mix.target.tolist() == pytest.approx(mix.source.map(targets).tolist())
    assert (mix.taken <= 2 * mix["size"]).all()
    for source, group in mix.groupby("source"):
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2
    assert collect_sorted_rows(
        queries.source_mix(spark, medium)
    ) == collect_sorted_rows(result)


def test_thresholds_select_closest_prefix_and_samples_nest_across_budgets(spark):
    sources = ["hot", "hot", "hot", "rare", None, "unweighted"]
    rows = [(i, "word " * (i * 7 % 23), "en", sources[i % 6]) for i in range(900)]
    weights = {"hot": 1.0, "rare": 6.0, None: 2.0}
    weight_rows = [*weights.items(), ("absent", 9.0)]
    doc_sizes = mixing.compute_doc_sizes(documents(spark, rows))
    weights_df = summary_frame(spark, weight_rows, "source STRING, weight DOUBLE")
    plan = mixing.plan_mix(
        doc_sizes, weights_df, [0.2, 0.9, 5.0], max_epochs=2.5, bucket_bits=4
    )
    mix = (
        mixing.with_copy_counts(doc_sizes, plan, col("draw"))
        .toPandas()
        .sort_values("draw")
    )

    assert not mix[mix.source == "unweighted"].copies.any()
    assert (np.diff(mix.pivot(index="doc_id", columns="budget").copies) >= 0).all()
    for budget, budget_mix in mix.groupby("budget"):
        groups = {
            source: budget_mix[budget_mix.source.isin([source])] for source in weights
        }
        totals = {source: group["size"].sum() for source, group in groups.items()}
        scaled_budget = budget * budget_mix["size"].sum() / sum(totals.values())
        for source, target in expected_allocations(
            totals, weights, scaled_budget, 2.5
        ).items():
            group = groups[source]
            prefix_sums = np.cumsum([0, *group["size"].tolist() * 3])
            assert group.copies.is_monotonic_decreasing
            error = abs((group.copies * group["size"]).sum() - target)
            assert error == pytest.approx(np.abs(prefix_sums - target).min())


def test_edge_case_rows_are_sampled_as_planned_without_sort_or_shuffle(odd):
    doc_sizes = mixing.compute_doc_sizes(odd)
    plan = mixing.plan_default_mix(doc_sizes)
    planned = mixing.with_copy_counts(doc_sizes, plan, col("draw"))
    sampled = mixing.sample_mix(odd, plan)

    weights = mixing.assign_cyclic_weights(doc_sizes, (5, 2, 1))
    assert dict(collect_sorted_rows(weights)) == {"": 5, "books": 2, "web": 1, None: 5}
    assert planned.count() == len(corpora.EDGE_CASE_ROWS)
    copies = planned.select(
        "doc_id", posexplode(array_repeat("size", expr("int(copies)")))
    )
    assert collect_sorted_rows(
        sampled.select("doc_id", "epoch")
    ) == collect_sorted_rows(copies.drop("col"))
    assert not {"Sort", "Exchange"} & set(get_physical_plan(sampled).split())
    corpora.assert_passed_through(sampled, "epoch")


def test_empty_input_or_blank_texts_give_an_empty_mix(spark, nothing):
    for docs in (nothing, documents(spark, [(1, None), (2, " ")])):
        assert (
            collect_sorted_rows(
                mixing.sample_mix(
                    docs, mixing.plan_default_mix(mixing.compute_doc_sizes(docs))
                )
            )
            == []
        )
