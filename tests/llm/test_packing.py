"""Tests that token IDs match the reference tokenizer and that sequence packing is lossless."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callsweep.llm.packing import (
    PackingConfig,
    assemble_sequences,
    plan_placements,
    pack_documents,
)
from callsweep.llm.queries import PACKING_CONFIG, TOKENIZER_FILE, cost_balanced_packing
from callsweep.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    load_fixture_rows,
    make_edge_case_texts,
)
from tests.support import get_fixture_dir, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r.,'!-0aZé電📞\x00\x1c\x85\xa0\u2003",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    vocabulary, rng = Vocabulary.load(name), Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [
        "".join(map(chr, rng.choices(range(32, 0x250), k=9))) for _ in range(5000)
    ]
    encoder = CachingEncoder(vocabulary)
    for batch in (
        [None],
        texts[::2],
        [*make_edge_case_texts(), *texts, " " * 100_000],
        [None],
        [],
    ):
        encoded = encoder.encode(pa.array(batch, pa.string()).cast(pa.binary()))
        actual = [np.frombuffer(ids, vocabulary.id_type).tolist() for ids in encoded]
        assert actual == reference_token_ids(vocabulary, batch)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_chunks_are_assigned_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(end_id=1, sequence_tokens=20, attention_parity=8)
    sequences = [[] for _ in range(-(-sum(lengths) // 20))]
    expected = []
    for length in sorted(lengths, reverse=True):
        costs = [
            (sum(map(config.cost, sequence)), n) for n, sequence in enumerate(sequences)
        ]
        if candidates := [
            (cost, n) for cost, n in costs if sum(sequences[n]) + length <= 20
        ]:
            sequences[min(candidates)[1]].append(length)
            expected.append((length, min(candidates)[1]))
    placements = plan_placements(lengths, config)
    assert [placement[2:4] for placement in placements[: len(expected)]] == expected
    slots = [(p.sequence, p.offset + n) for p in placements for n in range(p.length)]
    tokens = [(p.piece, p.skip + n) for p in placements for n in range(p.length)]
    assert len(set(slots)) == len(slots) and all(offset < 20 for _, offset in slots)
    assert sorted(tokens) == [
        (chunk_id, n) for chunk_id, size in enumerate(lengths) for n in range(size)
    ]


def test_fixture_documents_are_fully_packed_with_little_padding(spark, vocabulary):
    texts = [row["text"] for row in load_fixture_rows("sf0.01", "documents")]
    ids_by_doc = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(vocabulary, texts)
    ]
    chunks = cost_balanced_packing(spark, get_fixture_dir("sf0.01")).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == dict(enumerate(map(len, ids_by_doc)))
    assert (
        max(sequence_lengths.values()) == 2048
        and np.mean(list(sequence_lengths.values())) > 0.99 * 2048
    )


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "no id"),
        *[(50, "the same row")] * 3000,
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string")
    config = PackingConfig(end_id=1, sequence_tokens=256, pool_bytes=8000)
    chunks_df = pack_documents(docs_df, vocabulary, config)
    assert collect_sorted_rows(
        pack_documents(docs_df.repartition(5), vocabulary, config)
    ) == collect_sorted_rows(chunks_df)
    sequences = dict(
        assemble_sequences(chunks_df).select("sequence_id", "ids").collect()
    )
    assert max(map(len, sequences.values())) == 4 * 256
    actual = [
        (chunk.doc_id or -1, chunk.start + n, token)
        for chunk in chunks_df.collect()
        for n, token in enumerate(
            np.frombuffer(
                sequences[chunk.sequence_id], "<u4", chunk.length, 4 * chunk.offset
            )
        )
    ]
    expected = [
        (doc_id or -1, n, token)
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(vocabulary, [text for _, text in rows])
        )
        for n, token in enumerate([*ids, 1])
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_input(spark, vocabulary):
    assert (
        pack_documents(
            make_documents_df(spark, []), vocabulary, PACKING_CONFIG
        ).collect()
        == []
    )
