"""Tests for mixing sources to target weights."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from basketry.llm import queries, queries_sql
from basketry.llm.mixing import cycling_weights, mix_sources
from basketry.llm.source_flow import compute_capped_targets, route_tokens
from basketry.llm.words import word_count
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_test_df,
    prose,
    split_words,
)
from tests.support import assert_same_rows, group_records, rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_excess_over_source_cap_is_redistributed():
    weights = {"a": 1, "b": 2, "c": 3, "d": 2}
    caps = {"a": 900, "b": 900, "c": 30, "d": 90, "e": 9}
    assert compute_capped_targets(weights, caps, 300) == {
        "a": 60,
        "b": 120,
        "c": 30,
        "d": 90,
        "e": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_routing_matches_brute_force_min_cost_max_flow(seed):
    rng = Random(seed)
    patterns = [("a",), ("a", "b"), ("b", "c"), rng.choice([("b",), ("c",)])]
    sizes = {pattern: rng.choice([1, 2]) for pattern in rng.sample(patterns, 4)}
    quotas = {source: rng.randint(0, 6) for source in "abc"}
    edges = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(edges, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = all(
            outflow[x] <= 2 * sizes[x] for x in sizes
        ) and inflow <= Counter(quotas)
        # A token's cost is its pattern's epoch count once that token is included.
        return (
            is_feasible,
            sum(amounts),
            -sum(n * (n + 1) / sizes[x] for x, n in outflow.items()),
        )

    flows = route_tokens(sizes, quotas, 2)
    best_score = max(
        map(
            score_flow,
            product(*[range(2 * sizes[pattern] + 1) for pattern, _ in edges]),
        )
    )
    assert (
        score_flow([flows[pattern][source] for pattern, source in edges]) == best_score
    )


def test_each_source_is_within_one_document_of_target(spark, corpus, corpus_sql):
    result_df = queries.mix_documents(spark, corpus)
    sizes_df = result_df.select("doc_id", "size", "source_size")
    assert_same_rows(sizes_df, corpus_sql(queries_sql.SOURCE_SIZES))
    actual = collect_by_id(result_df)
    mixed = [row | actual[row["doc_id"]] for row in corpus_sql("FROM documents")]
    rows_by_source = group_records(mixed, "source", "size")
    weights = cycling_weights(sorted(rows_by_source))
    total_size = sum(row["size"] for row in actual.values())
    for source, source_rows in rows_by_source.items():
        assert source_rows[0]["target"] == pytest.approx(
            total_size * weights[source] / sum(weights.values())
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= source_rows[-1]["size"] / 2 + 1
        )
        assert (
            max(row["copies"] for row in source_rows)
            - min(row["copies"] for row in source_rows)
            <= 1
        )


def test_multi_source_documents_are_assigned_to_minimise_repetition(spark):
    memberships = [["web"], ["web", "code", "web"], ["code", "web"], ["books"]]
    docs = make_test_df(
        spark, enumerate(memberships * 100), "doc_id bigint, source array<string>"
    )
    weights = {"web": 1, "code": 2, "books": 1.5}

    def sample_documents(df, seed=1):
        sampled_rows = rows(
            mix_sources(df, lit(10), weights, 1.125, seed=seed).documents()
        )
        return sorted((row["doc_id"], row["drawn_for"]) for row in sampled_rows)

    samples = sample_documents(docs)
    sample_counts = Counter((doc_id % 4, source) for doc_id, source in samples)
    assert sample_counts == {
        (0, "web"): 100,
        (1, "code"): 100,
        (2, "code"): 100,
        (3, "books"): 150,
    }
    assert (
        sample_documents(docs.repartition(5))
        == samples
        != sample_documents(docs, seed=2)
    )


def test_handles_edge_case_rows_and_undersized_sources(spark):
    records = [(n, text, "é") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (3, "one", "é")
    ]
    records += [(None, prose(0, 100_000), "Z"), (20, "", "a"), (21, "two words", None)]
    mix = mix_sources(
        make_test_df(spark, records, DOCUMENT_SCHEMA),
        word_count("text"),
        cycling_weights,
    )
    sources = rows(mix.sources)
    assert [row["source"] for row in sources] == ["Z", "a", "é", None]
    assert all(
        row["target"] == 3 * row["source_size"] == row["routed"] for row in sources[1:]
    )
    assert sum(row["target"] - row["source_size"] for row in sources) == pytest.approx(
        0
    )
    draws = rows(mix.draws)
    assert len(draws) == len(records) and {row["plan"] for row in draws} == {"extra"}
    for row in draws:
        expected_copies = bool(split_words(row["text"])) * (
            1 if row["source"] == "Z" else 3
        )
        assert row["drawn_for"] == [row["source"]] * expected_copies


def test_sources_with_duplicate_or_null_ids_meet_targets(spark):
    records = [(7, "four words each time", "a")] * 900 + [
        (n, "a b c d", "c") for n in range(900)
    ]
    records += [(None, f"nameless text number {n}", "b") for n in range(900)]
    docs = make_test_df(spark, records, DOCUMENT_SCHEMA)

    def count_samples(df):
        mix = mix_sources(df, word_count("text"), {"a": 1, "b": 3, "c": 2})
        return Counter(
            (row["source"], row["doc_id"], row["text"]) for row in rows(mix.documents())
        )

    sample_counts = count_samples(docs)
    counts_by_source = Counter(source for source, _, _ in sample_counts.elements())
    assert counts_by_source == pytest.approx({"a": 450, "b": 1350, "c": 900}, abs=2)
    assert count_samples(docs.repartition(5)) == sample_counts


def test_empty_input_produces_empty_mix(spark):
    mix = mix_sources(
        make_test_df(spark, [], DOCUMENT_SCHEMA), word_count("text"), cycling_weights
    )
    assert not rows(mix.documents()) and not rows(mix.sources)
