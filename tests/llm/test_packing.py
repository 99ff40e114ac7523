"""Tests for tokenization and sequence packing, including exact round trips."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from panelcast.llm.packing import (
    PackingSpec,
    assemble_sequences,
    balance_steps,
    pack_documents,
    plan_windows,
)
from panelcast.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_DEFINITION = read_tokenizer()
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION)
FRAGMENTS = [*" \n\n  \t\r.,'!1aZsÿ×éЖ語\x85\xa0\u2003", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=30
)


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, lengths.cumsum())[:-1]]


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == [*map(ids_of, texts)]


def test_custom_tokenizer_falls_back_to_full_text_encoding():
    custom_tokenizer = Tokenizer.from_str(TOKENIZER_DEFINITION)
    custom_tokenizer.normalizer = normalizers.Replace("o t", "")
    assert encode_texts(Encoder(custom_tokenizer.to_str()), ["go to", ""]) == [
        ids_of("go to", custom_tokenizer),
        [],
    ]


def test_fills_large_gaps_from_shorter_tiers_before_splitting():
    windows = plan_windows(
        [20, 11, 6, 5, 3, 3], PackingSpec((4, 8, 16), step_tokens=16)
    )
    assert [(tier, [tuple(piece) for piece in pieces]) for tier, pieces in windows] == [
        (16, [(16, 0, 0)]),
        (16, [(11, 1, 0), (5, 3, 0)]),
        (8, [(6, 2, 0), (2, 4, 0)]),
        (4, [(4, 0, 16)]),
        (4, [(3, 5, 0), (1, 4, 2)]),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 5000) | st.just(1025), max_size=80))
def test_all_windows_except_last_are_full(lengths):
    windows = plan_windows(lengths, PackingSpec())
    token_counts = [sum(piece.length for piece in window.pieces) for window in windows]
    assert sum(token_counts) == sum(lengths) and token_counts[:-1] == [
        window.tier for window in windows[:-1]
    ]


def test_step_groups_have_single_tier_and_balanced_costs():
    lengths = np.random.default_rng(0).integers(1, 3000, 2000).tolist()
    windows = plan_windows(lengths, PackingSpec())
    steps = balance_steps(windows, 32_768)
    assert sorted(window for step in steps for window in step) == sorted(windows)
    for step in steps:
        assert (
            len({window.tier for window in step}) == 1
            and len(step) * step[0].tier <= 32_768
        )
    max_tier_steps = [step for step in steps if step[0].tier == 2048]
    assert {len(step) for step in max_tier_steps[:-1]} == {16}
    costs = [
        sum(p.length**2 for w in step for p in w.pieces) / len(step)
        for step in max_tier_steps
    ]
    assert max(costs) < 1.08 * min(costs)


def test_fills_partial_steps_across_blocks(spark, either_join):
    docs = documents(
        spark, [generate_text(n, 1 + n % 20) for n in range(1500)]
    ).coalesce(1)
    pieces = pack_documents(
        docs, PackingSpec((32, 128), step_tokens=1024, block_tokens=500)
    )
    steps = assemble_sequences(pieces).groupBy("step_group", "tier").count().collect()
    assert len(steps) == len({step.step_group for step in steps})
    for tier in (32, 128):
        sizes = [step["count"] for step in sorted(steps) if step.tier == tier]
        assert set(sizes[:-1]) == {1024 // tier}


def test_packs_duplicate_documents_into_separate_windows():
    lengths = np.random.default_rng(0).integers(1, 900, 1000).repeat(3).tolist()
    windows = plan_windows(
        lengths, PackingSpec(), [row // 3 for row in range(len(lengths))]
    )
    assert sum(piece.length for window in windows for piece in window.pieces) == sum(
        lengths
    )
    for tier, pieces in windows[:-3]:
        assert len({piece.document // 3 for piece in pieces}) == len(pieces)
        assert sum(piece.length for piece in pieces) == tier


def test_fills_windows_when_all_documents_are_duplicates():
    lengths = [100] * 5000
    assert plan_windows(lengths, PackingSpec(), [7] * 5000) == plan_windows(
        lengths, PackingSpec()
    )


def test_pieces_reconstruct_documents_and_sequences(spark, either_join):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 7 * n, "bb") for n in range(90)),
        generate_text(1, 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts)).coalesce(2)
    pieces = pack_documents(docs, PackingSpec(block_tokens=5000))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    rows = pieces.collect()
    for row in sorted(rows, key=lambda row: row.start):
        assert (
            row.start == len(by_document[row.doc_id]) and len(row.ids) == 4 * row.length
        )
        by_document[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert by_document == {n: [*ids_of(text), 1] for n, text in enumerate(texts)}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(by_sequence[row.sequence_id]) <= row.tier - row.length
        assert row.doc_tokens == len(by_document[row.doc_id])
        by_sequence[row.sequence_id] += np.frombuffer(row.ids, "<u4").tolist()
    assembled = assemble_sequences(pieces).collect()
    assert {
        r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in assembled
    } == by_sequence


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, "the the", None, None)] * 2, DOCUMENT_SCHEMA
    ).coalesce(1)
    pieces = pack_documents(docs).select("doc_id", "doc_row", "length", "offset")
    assert pieces.collect() == [(None, 1, 3, 0), (None, 0, 3, 3)]
    assert pack_documents(documents(spark, [])).collect() == []
