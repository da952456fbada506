import heapq
import json
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries, tokenizing
from starmart.llm.huffman import HuffmanCode, EncodedBatch, code_lengths
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    DOCS_WITH_INVALID_IDS,
    collect_by_id,
    create_documents_df,
    build_edge_case_corpus,
    generate_text,
    load_sample_corpus,
    token_ids,
)

FRAGMENTS = [
    *"aZ1.'<|\n\t\x1c\x85\xa0\u2003\u3000é×ΣИ\u0301\u0338漢😀",
    " ",
    " ",
    "'ll",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name", [queries.STORAGE_TOKENIZER, queries.TRAINING_TOKENIZER]
)
@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        min_size=1,
    )
)
def test_fragment_tokenization_matches_full_text_tokenization(name, texts):
    ids, counts = Vocabulary.from_file(name).encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == [token_ids(name, t) for t in texts]


def test_fragment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 3000)
    vocabulary = Vocabulary.from_file(queries.STORAGE_TOKENIZER)
    for text in (generate_text(seed, 400, 300) for seed in range(5)):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == token_ids(
            queries.STORAGE_TOKENIZER, text
        )


def test_unknown_tokenizer_falls_back_to_full_text_tokenization():
    config = json.loads(Vocabulary.from_file(queries.STORAGE_TOKENIZER).definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "one, two.\nthree <|endoftext|>"
    tokenizer.encode_special_tokens = True
    ids, _ = Vocabulary(json.dumps(config), end_id=7, specials_as_text=True).encode(
        pa.array([text])
    )
    assert ids.tolist() == [*tokenizer.encode(text).ids, 7]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
@settings(deadline=None, max_examples=40)
def test_length_limited_code_is_optimal(counts):
    lengths = code_lengths(np.array(counts), 3)
    candidates = (
        candidate
        for candidate in product((1, 2, 3), repeat=len(counts))
        if sum(2**-n for n in candidate) <= 1
    )
    assert lengths.max() <= 3 and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in candidates
    )


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 5000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged_weight = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged_weight)
        cost += merged_weight
    assert code_lengths(counts, 25) @ counts == cost
    with pytest.raises(ValueError):
        code_lengths(counts, 8)


@given(
    st.lists(st.lists(st.integers(0, 40), min_size=1, max_size=60), min_size=1),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_huffman_round_trip_and_independent_block_decoding(documents, block_size):
    ids = np.concatenate(documents)
    counts = np.array([len(document) for document in documents])
    code = HuffmanCode(code_lengths(np.bincount(ids) ** 4, 12), block_size)
    encoded = code.encode(ids, counts)
    assert np.array_equal(code.decode(encoded, counts), ids)

    last_block_index = encoded.block_counts[0] - 1
    single_block = EncodedBatch(
        encoded.data,
        encoded.byte_counts[:1],
        encoded.checkpoints[last_block_index : last_block_index + 1],
        np.array([1]),
    )
    tail = documents[0][last_block_index * block_size :]
    assert code.decode(single_block, np.array([len(tail)])).tolist() == tail


def test_sample_token_ids_match_reference(spark, many_partitions, data_sets):
    expected, start = {}, 0
    for doc_id, text in sorted(load_sample_corpus("sf0.001")):
        ids = np.array(token_ids(queries.STORAGE_TOKENIZER, text), "<u4")
        expected[doc_id] = (start, len(ids), crc32(ids))
        start += len(ids)
    assert (
        collect_by_id(
            queries.stored_token_ids(spark, data_sets[0]),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


@pytest.mark.parametrize(
    "docs",
    [[*build_edge_case_corpus(), *DOCS_WITH_INVALID_IDS], [(1, None)], []],
    ids=["odd", "one id", "empty"],
)
def test_token_file_round_trip_returns_all_rows_in_order(
    spark, many_partitions, tmp_path, docs
):
    write_token_files(
        create_documents_df(spark, docs),
        Vocabulary.from_file(queries.STORAGE_TOKENIZER),
        str(tmp_path),
    )
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(map(repr, actual)) == sorted(
        repr((i, token_ids(queries.STORAGE_TOKENIZER, t))) for i, t in docs
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()

    files = sorted(tmp_path.glob("streams/*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in rows]
        == sorted(stored_doc_ids, key=lambda i: (i is not None, i or 0))
    )
