"""Tests for token alignment, checked against byte-offset sets and brute-force token comparison."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm import jobs, tokenizer_pair
from panelcast.llm.alignment import (
    align_documents,
    count_links,
    explode_token_groups,
    with_link_statistics,
)
from panelcast.llm.shared_cuts import find_shared_boundaries
from panelcast.llm.tokenizer_pair import PieceEncoder, TokenizerPair, Vocabulary
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# SentencePiece treats U+2581 as a space, so the last text doesn't round-trip.
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n, 40, lang) for n, lang in enumerate(["aa", "bb"] * 5)),
    "a <|endoftext|> b </s><unk><0x41>",
    "  麺類 \U0001f375\r\n\n  it's 12345.",
    "=" * 700,
    "one",
    "low▁block",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.read()


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that encodes text with tokenizers A and B as (id, start byte, end byte)."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_a = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )

    def count_piece_bytes(token_id):
        return (
            1
            if tokenizer_b.is_byte(token_id)
            else len(tokenizer_b.id_to_piece(token_id).replace("▁", " ").encode())
        )

    def add_offsets(ids, sizes):
        return [
            (token_id, *span)
            for token_id, span in zip(ids, pairwise(accumulate(sizes, initial=0)))
        ]

    def get_spans(text):
        if not text or "▁" in text:
            return [], []
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        return add_offsets(a_encoding.ids, map(len, a_encoding.tokens)), add_offsets(
            b_ids, map(count_piece_bytes, b_ids)
        )

    return get_spans


def reference_groups(a_tokens, b_tokens):
    boundaries = sorted(
        {0} | {end for *_, end in a_tokens} & {end for *_, end in b_tokens}
    )
    group_by_offset = [
        group_index
        for group_index, span in enumerate(pairwise(boundaries))
        for _ in range(*span)
    ]
    groups = [(*span, [], []) for span in pairwise(boundaries)]
    for field_index, tokens in ((2, a_tokens), (3, b_tokens)):
        for token_id, start, _ in tokens:
            groups[group_by_offset[start]][field_index].append(token_id)
    return groups


def reference_links(a_tokens, b_tokens):
    return [
        (a_id, b_id)
        for a_id, a_start, a_end in a_tokens
        for b_id, b_start, b_end in b_tokens
        if a_start < b_end and b_start < a_end
    ]


def reference_statistics(tokenized):
    links_by_doc = [reference_links(*doc_tokens) for doc_tokens in tokenized]
    counts = Counter(link for links in links_by_doc for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    best_links = {
        link for link, count in counts.items() if count == max_counts[link[1]]
    }
    doc_stats = [
        (len(links), sum(x in best_links for x in links), sum(map(counts.get, links)))
        for links in links_by_doc
    ]
    return counts, best_links, doc_stats


@given(st.sets(st.integers(1, 199)), st.sets(st.integers(1, 199)))
def test_shared_boundaries_match_set_intersection(a, b):
    a_ends, b_ends = (np.array(sorted({0, 200} | boundaries)) for boundaries in (a, b))
    indices = find_shared_boundaries(a_ends, b_ends, np.array([0, len(a_ends) - 1]))
    assert a_ends[indices].tolist() == sorted({0, 200} | a & b)


@pytest.mark.parametrize(
    "extra_pieces", [[], [b"of the"]], ids=["by word", "whole texts"]
)
def test_cached_encoding_matches_full_text_encoding(pair, monkeypatch, extra_pieces):
    monkeypatch.setattr(tokenizer_pair, "_REMEMBERED_BYTES", 5000)
    entries = pa.concat_arrays([pair.b.entries, pa.array(extra_pieces, pa.binary())])
    encoder = PieceEncoder(pair.b_model, Vocabulary(entries))
    model = SentencePieceProcessor(model_proto=pair.b_model)
    fragments = [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "\0",
        "the",
        "ing",
        "7",
        "麺",
        "<s>",
        "\xa0",
    ]
    text_strategy = st.lists(
        st.sampled_from(fragments) | st.text(max_size=3), max_size=12
    ).map("".join)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(text_strategy.filter(lambda text: "▁" not in text), max_size=5))
    def assert_encodings_match(texts):
        encoded = encoder.encode(pa.array([f" {text}" for text in texts], pa.string()))
        ids_by_text = np.split(encoded.ids, encoded.counts.cumsum())[:-1]
        assert [ids.tolist() for ids in ids_by_text] == [*map(model.encode, texts)]

    assert_encodings_match()


def test_finds_single_boundary_far_from_midpoint_of_long_text():
    a_ends = np.array([0, *range(1, 200_000, 2), 200_000])
    b_ends = np.array([0, 1, *range(2, 200_001, 2)])
    last_index = len(a_ends) - 1
    assert find_shared_boundaries(
        a_ends, b_ends, np.array([0, last_index])
    ).tolist() == [0, 1, last_index]


def test_token_groups_and_spans_match_reference(spark, pair, spans_of):
    texts = [
        *TEXTS,
        "information " * 90_000 + generate_text(7, 3000, "bb"),
        "after the long one",
    ]
    aligned_df = align_documents(
        with_conflicting_columns(documents(spark, texts)).coalesce(2), pair
    )
    actual_columns = explode_token_groups(aligned_df).toArrow().to_pydict().values()
    assert sorted(zip(*actual_columns)) == [
        (doc_id, group_index, *group)
        for doc_id, text in enumerate(texts)
        for group_index, group in enumerate(reference_groups(*spans_of(text)))
    ]


@pytest.mark.parametrize("common_links", [1, 200, 10**6])
def test_link_statistics_match_reference_for_any_common_link_limit(
    spark, pair, spans_of, common_links
):
    counts, best_links, doc_stats = reference_statistics([*map(spans_of, TEXTS)])
    assert len(best_links) > len(
        {b_id for _, b_id in best_links}
    ), "the texts should have tied pairs"
    aligned_df = align_documents(documents(spark, TEXTS).coalesce(2), pair).cache()
    link_counts_df = count_links(aligned_df, pair)
    assert set(link_counts_df.collect()) == {
        (*link, n, link in best_links) for link, n in counts.items()
    }
    conflicting_df = aligned_df.selectExpr(
        "*", "'extra' AS _sums", "'extra' AS _row", "'extra' AS link"
    )
    rows = sorted(
        with_link_statistics(
            conflicting_df, link_counts_df, pair, common_links
        ).collect()
    )
    assert [(row.n_links, row.n_best, row.count_sum) for row in rows] == doc_stats
    assert {(row["_sums"], row["_row"], row.link) for row in rows} == {("extra",) * 3}
    aligned_df.unpersist()


def test_job_counts_duplicate_rows_and_hashes_groups(spark, spans_of, tmp_path):
    rows = [*enumerate(TEXTS), (9, TEXTS[9]), (None, "no id")]
    docs_df = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    with_conflicting_columns(docs_df).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenized = [spans_of(text) for _, text in rows]
    expected = []
    for (doc_id, _), (a_tokens, b_tokens), stats in zip(
        rows, tokenized, reference_statistics(tokenized)[2]
    ):
        groups = [
            [",".join(map(str, ids)) for ids in group[2:]]
            for group in reference_groups(a_tokens, b_tokens)
        ]
        serialized = ";".join(map("|".join, groups))
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, len(a_tokens), len(b_tokens), len(groups), *stats, digest)
        )
    assert Counter(jobs.token_alignments(spark, str(tmp_path)).collect()) == Counter(
        expected
    )


def test_handles_empty_input_and_texts_without_tokens(spark, pair):
    # The second text is a single byte that is deliberately invalid UTF-8.
    no_tokens_df = spark.sql(
        "SELECT 1 AS doc_id, explode(array(NULL, string(x'ff'))) AS text"
    )
    for docs_df, expected in (
        (documents(spark, []).coalesce(1), []),
        (no_tokens_df, [(0, "", 0, 0)] * 2),
    ):
        aligned_df = align_documents(docs_df, pair)
        result_df = with_link_statistics(
            aligned_df, count_links(aligned_df, pair), pair
        )
        assert (
            result_df.select("n_a", "groups", "n_links", "count_sum").collect()
            == expected
        )
