"""Tests for the five-stage corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from basketry.sources.store import Store
from tests.llm.support import EDGE_CASE_TEXTS, make_test_df, prose, split_words
from tests.support import rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Fake credential, used only in tests.
PASSWORD = "hunter2hunter2"


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    texts = [prose(seed) for seed in range(60)]
    texts += [f"{prose(60)} The password = {PASSWORD} is old.", prose(61, 9000)]
    texts += [
        texts[0],
        texts[1] + " One more.",
        prose(62).replace(" ", "$$$ "),
        *EDGE_CASE_TEXTS,
    ]
    sources = ["a"] * 50 + ["b"] * 10 + [None, "a"] + ["b"] * 20
    records = [(n, text, None, sources[n], None) for n, text in enumerate(texts)]
    docs = make_test_df(spark, records + records[:3], DOCUMENT_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    packed = rows(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)))
    stage_dfs = [
        Store(spark, tmp_path / name).read() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = map(rows, stage_dfs)
    assert sorted(row["doc_id"] for row in filtered) == sorted([*range(64), 0, 1, 2])
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(62))
    for row in redacted:
        assert row["text"] == texts[row["doc_id"]].replace(PASSWORD, "[SECRET]")
        assert row["n_chars"] == len(row["text"])
    copies = Counter(row["doc_id"] for row in mixed)
    assert {copies[n] for n in range(50, 61)} == {3} and {
        copies[n] for n in range(50)
    } == {0, 1}
    word_counts = Counter(
        word for row in packed for chunk in row["pieces"] for word in split_words(chunk)
    )
    assert word_counts == Counter(
        word for row in mixed for word in split_words(row["text"])
    )


@pytest.mark.parametrize("records", [[], [(None,) * 5]], ids=["no rows", "only nulls"])
def test_every_stage_handles_empty_or_all_null_input(spark, records):
    docs = make_test_df(spark, records, DOCUMENT_SCHEMA)
    row_counts = [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES]
    assert row_counts == [0, len(records), len(records), 0, 0]
