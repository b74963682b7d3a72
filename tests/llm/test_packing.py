"""Tests for packing documents into variable-length sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm import queries
from basketry.llm.packing import SequenceLengths, best_fit_decreasing, pack_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_test_df,
    prose,
    split_words,
)
from tests.support import rows

SHORT_SEQUENCE_LENGTHS = SequenceLengths((4, 10, 16), overhead=2, attention_parity=50)


def reassemble_documents(sequences):
    """Return each document's chunks, ordered by start offset."""
    chunks_by_doc = defaultdict(list)
    for row in sequences:
        for doc_id, start, chunk in zip(row["doc_ids"], row["starts"], row["pieces"]):
            chunks_by_doc[doc_id].append((start, chunk))
    return {
        doc_id: [chunk for _, chunk in sorted(chunks)]
        for doc_id, chunks in chunks_by_doc.items()
    }


def test_best_fit_decreasing_matches_worked_example():
    # Length 10 has the lowest cost per token. The size-3 item is placed by best fit, not first fit.
    assignments, capacities = best_fit_decreasing(
        [12, 7, 3, 2, 2, 1], SHORT_SEQUENCE_LENGTHS
    )
    assert assignments.tolist() == [0, 1, 1, 0, 0, 2] and capacities.tolist() == [
        16,
        10,
        4,
    ]


def test_cost_model_determines_sequence_length():
    assert set(best_fit_decreasing([2] * 80, SHORT_SEQUENCE_LENGTHS)[1]) == {10}
    assert set(
        best_fit_decreasing([2] * 80, SequenceLengths((4, 10, 16), 20, 50))[1]
    ) == {16}
    with pytest.raises(ValueError, match="ascend"):
        SequenceLengths((8, 4))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_each_sequence_uses_smallest_sufficient_capacity(sizes):
    sizes = sorted(sizes, reverse=True)
    assignments, capacities = best_fit_decreasing(sizes, SHORT_SEQUENCE_LENGTHS)
    for num_tokens, capacity in zip(
        np.bincount(assignments, sizes), capacities, strict=True
    ):
        assert num_tokens > 0 and capacity == min(
            x for x in SHORT_SEQUENCE_LENGTHS.capacities if x >= num_tokens
        )


def test_sample_corpus_packs_efficiently_and_round_trips(spark, corpus, corpus_sql):
    packed = rows(queries.pack_documents(spark, corpus))
    chunks_by_doc = reassemble_documents(packed)
    for row in corpus_sql("FROM documents"):
        assert "".join(chunks_by_doc[row["doc_id"]]) == row["text"]
        assert len(chunks_by_doc[row["doc_id"]]) == -(
            -len(split_words(row["text"])) // 4096
        )
    for row in packed:
        assert [len(split_words(chunk)) for chunk in row["pieces"]] == row["lengths"]
        assert sum(row["lengths"]) == row["n_tokens"] <= row["capacity"]
    assert sum(row["n_tokens"] for row in packed) > 0.98 * sum(
        row["capacity"] for row in packed
    )


def test_edge_case_and_long_texts_round_trip_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f" \n{prose(0, 30_000)}\t",
        *[prose(n, n) for n in range(1, 60)],
    ]
    docs = documents(spark, texts)
    packed, packed_after_repartition = (
        collect_by_id(
            pack_sequences(df, lengths=SHORT_SEQUENCE_LENGTHS, lot_bytes=50_000),
            "sequence_id",
        )
        for df in (docs, docs.repartition(5))
    )
    assert packed == packed_after_repartition
    reassembled = {
        doc_id: "".join(chunks)
        for doc_id, chunks in reassemble_documents(packed.values()).items()
    }
    assert reassembled == {
        doc_id: text for doc_id, text in enumerate(texts) if split_words(text)
    }


def test_token_ids_are_packed_like_words(spark):
    records = [(1, list(range(40))), (2, []), (3, None), (None, [7, 8])]
    docs = make_test_df(spark, records, "doc_id bigint, token_ids array<int>")
    chunks_by_doc = reassemble_documents(
        rows(pack_sequences(docs, "token_ids", SHORT_SEQUENCE_LENGTHS))
    )
    assert {doc_id: sum(chunks, []) for doc_id, chunks in chunks_by_doc.items()} == {
        1: list(range(40)),
        None: [7, 8],
    }


def test_heavily_duplicated_rows_are_preserved_and_balanced_across_buckets(spark):
    docs = make_test_df(
        spark, [(1, "same three words")] * 6000, "doc_id bigint, text string"
    )
    packed = rows(pack_sequences(docs.coalesce(1), lot_bytes=200_000))
    assert Counter(chunk for row in packed for chunk in row["pieces"]) == {
        "same three words": 6000
    }
    chunks_per_bucket = Counter(
        row["sequence_id"] >> 32 for row in packed for _ in row["pieces"]
    )
    assert len(chunks_per_bucket) == 9 and set(chunks_per_bucket.values()) == {666, 667}


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_input_without_tokens_produces_no_sequences(spark, texts):
    assert not rows(pack_sequences(documents(spark, texts)))
