"""Test that packing preserves all tokens and that local search improves on best-fit decreasing."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playweave.llm import jobs
from playweave.llm.kernels import tokens
from playweave.llm.kernels.bins import best_fit_decreasing, pack_bins
from playweave.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_chunks,
    tokenize_into_chunks,
)
from playweave.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    table,
    add_extra_columns,
)
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    *"  \n\n\t.,#'saZ1éÿ×я\u00a0\u2003\x85\x1c\U0001f3b5",
    "'ll",
    "the",
    "<|endoftext|>",
]
PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def read_tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_tokenizer_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_BYTES", 2000)
    word_tokenizer = tokens.WordTokenizer(read_tokenizer_file(name))
    reference = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=8,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in word_tokenizer.encode(texts)
        ] == expected

    assert_same_token_ids()


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60).map(np.array))
def test_packs_each_item_once_in_no_more_bins_than_best_fit(lengths):
    bins = pack_bins(lengths, 30)
    assert sorted(item for items in bins for item in items) == [*range(len(lengths))]
    assert max(lengths[items].sum() for items in bins) <= 30
    assert len(bins) <= len(best_fit_decreasing(lengths, 30))


def test_small_inputs_pack_within_one_bin_of_optimum():
    def find_min_bins(remaining: list[int], loads: tuple[int, ...] = ()) -> int:
        if not remaining:
            return len(loads)
        next_states = {
            tuple(sorted((*loads[:i], load + remaining[0], *loads[i + 1 :])))
            for i, load in enumerate((*loads, 0))
            if load + remaining[0] <= 30
        }
        return min(find_min_bins(remaining[1:], state) for state in next_states)

    cases = np.random.default_rng(2).integers(5, 18, (100, 8))
    extra_bins = [
        len(pack_bins(lengths, 30)) - find_min_bins(lengths.tolist())
        for lengths in cases
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 3


def test_equal_length_chunks_are_ordered_by_doc_id(spark):
    chunks = table(spark, [(doc_id, 0, 5) for doc_id in (4, 2, 3, 1)], PIECE_SCHEMA)
    packed_df = pack_chunks(chunks, capacity=10).sort("sequence_id", "offset")
    assert collect_tuples(packed_df.select("doc_id", "offset")) == [
        (1, 0),
        (2, 5),
        (3, 0),
        (4, 5),
    ]


def test_local_search_uses_fewer_bins_than_best_fit():
    example = np.array([4, 4, 3, 3, 3, 3])
    assert (len(best_fit_decreasing(example, 10)), len(pack_bins(example, 10))) == (
        3,
        2,
    )
    lengths = np.random.default_rng(0).integers(200, 500, 600)
    assert len(pack_bins(lengths, 1024)) <= 0.97 * len(
        best_fit_decreasing(lengths, 1024)
    )


def test_token_ids_round_trip_through_packed_sequences(spark, plain_ids):
    texts = [*EDGE_CASE_TEXTS, *(" a" * size for size in (62, 63, 64, 127, 128))]
    texts += [generate_text(seed, seed) for seed in range(80)]
    chunks = tokenize_into_chunks(documents(spark, texts), capacity=64)
    chunks = add_extra_columns(chunks, "offset", "shard")
    packed_df = materialize(pack_chunks(chunks, capacity=64, pieces_per_shard=30))
    assert_extra_columns_preserved(packed_df, "shard")
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert max(map(len, sequences.values())) == 4 * 64
    restored = [[] for _ in texts]
    for row in packed_df.sort("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        restored[row.doc_id] += ids.tolist()
    assert restored == [*map(plain_ids, texts)]
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, restored))


def test_packs_duplicate_and_null_id_chunks_and_rejects_oversized_chunks(spark):
    chunks = table(
        spark, [(1, 0, 5), (1, 0, 5), (None, 0, 10), (None, 0, 10)], PIECE_SCHEMA
    )
    sequence_lengths = (
        pack_chunks(chunks, capacity=10).groupBy("sequence_id").sum("length")
    )
    assert [length for _, length in collect_tuples(sequence_lengths)] == [10, 10, 10]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks, capacity=9)


def test_sample_packs_with_high_utilization(spark, corpus, plain_ids):
    ids_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text in corpus.rows("SELECT doc_id, text FROM documents")
    }
    rows = (
        jobs.packing_plan(spark, corpus.folder).sort("sequence_id", "offset").collect()
    )
    sequence_lengths = {}
    for row in rows:
        chunk_ids = np.array(ids_by_doc[row.doc_id][row.start :][: row.length], "<u4")
        assert (row.ids_crc32, row.offset) == (
            zlib.crc32(chunk_ids),
            sequence_lengths.get(row.sequence_id, 0),
        )
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert (
        sum(sequence_lengths.values()) == sum(map(len, ids_by_doc.values()))
        and max(sequence_lengths.values()) == 1024
    )
    assert sum(sequence_lengths.values()) >= 0.99 * 1024 * len(sequence_lengths)
