"""Tests for word and line statistics and the quality rules that use them."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from basketry.frames import create_literal_df
from basketry.llm import queries, queries_sql
from basketry.llm.quality_rules import (
    LabelModel,
    Rule,
    drop_low_quality,
    evaluate_quality,
)
from basketry.llm.text_statistics import RATIOS, compute_batch_counts
from basketry.llm.words import TokenBatch, utf8_bytes, word_starts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_words,
)
from tests.support import assert_same_rows, rows


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        pos + i
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab é#\n\r\t\v\xa0\x1c😀", max_size=40), min_size=2, max_size=5)
)
def test_batch_counts_match_reference_implementation(texts):
    # Use a slice with a non-zero buffer offset, like most slices in a task.
    sliced = pa.array(texts)[1:]
    counts = compute_batch_counts(TokenBatch.words(sliced), TokenBatch.lines(sliced))
    for i, text in enumerate(texts[1:]):
        assert (
            reference_counts(text).items()
            <= {name: counts[name][i] for name in counts}.items()
        )
    assert len(word_starts(*utf8_bytes(sliced))) == counts["n_words"].sum()


def test_edge_case_and_long_texts_are_counted_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000) + " end of it end of it",
        prose(2, 49),
        prose(2, 50),
    ]
    results = collect_by_id(evaluate_quality(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= results[doc_id].items()
    assert not any(results[doc_id]["kept"] for doc_id in range(len(EDGE_CASE_TEXTS)))
    assert [results[len(texts) - offset]["kept"] for offset in (2, 1)] == [False, True]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_docs = documents(spark, ["x"]).withColumn(
        "text", lit(b"a \xff b").cast("string")
    )
    assert rows(evaluate_quality(invalid_docs))[0]["word_chars"] == 3


def test_sample_counts_match_sql_and_verdicts_match_labels(spark, corpus, corpus_sql):
    verdicts = queries.document_quality_verdicts(spark, corpus)
    assert_same_rows(
        verdicts.drop("kept", "quality"), corpus_sql(queries_sql.TEXT_COUNTS)
    )
    results = collect_by_id(verdicts)
    for label in corpus_sql("SELECT * FROM labels"):
        row = results[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    names = [
        "plain_words",
        "function_words",
        "capital_words",
        "top_word",
        "distinct_words",
    ]
    sensitivity = np.array([0.95, 0.9, 0.85, 0.8, 0.55])
    specificity = np.array([0.9, 0.7, 0.85, 0.6, 0.5])
    is_good = rng.random((20_000, 1)) < 0.7
    votes = rng.random((20_000, 5)) < np.where(is_good, sensitivity, 1 - specificity)
    ddl = ", ".join(f"{RATIOS[name][0]} bigint" for name in names)
    df = create_literal_df(spark, votes.astype(int).tolist(), ddl).withColumn(
        "n_words", lit(1)
    )
    rules = [Rule(name, (1, 1), (1, 1)) for name in names]
    model = LabelModel.fit(df, struct(*df.columns), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(specificity, abs=0.03)


def test_filter_tolerates_one_failed_rule_but_not_several(spark):
    clean = [prose(seed) for seed in range(40)] + [prose(40).replace(".", "")]
    junk = [prose(seed).replace(" ", "### ") for seed in range(50, 56)]
    docs = documents(spark, [*clean, *junk, None])
    filtered_docs = drop_low_quality(docs.union(docs.filter("doc_id = 0")))
    assert filtered_docs.schema == docs.schema
    assert sorted(row["doc_id"] for row in rows(filtered_docs)) == [
        0,
        *range(len(clean)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not rows(evaluate_quality(documents(spark, [])))
    assert not rows(drop_low_quality(documents(spark, [])))
