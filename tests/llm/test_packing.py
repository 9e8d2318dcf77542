"""Tests that best-fit decreasing sequence packing preserves all tokens with little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linemill.llm import queries, tokenizing
from linemill.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tests.llm.corpus import SAMPLE_DIR, documents, generate_text, read_sample_rows
from tests.support import collect_sorted_rows

END, PAD = 2, 49_999

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "It's ΟΔΟΣ, İstanbul e\u0301 \u0301x\x1cy\xa0z 漢字 🙂 <|endoftext|> 123"),
    (5, generate_text(20_000, 1)),
    (6, "x" * 5_000),
    (7, "twice"),
    (7, "twice"),
    (None, "no id"),
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoder(name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_packer_matches_linear_search(capacity):
    packer, free_space = BestFitPacker(capacity), []
    for length in random.Random(capacity).choices(range(1, capacity + 1), k=500):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = packer.place(length)
        if bin_index == len(free_space):
            free_space.append(capacity)
        assert free_space[bin_index] == best_fit == capacity - offset
        free_space[bin_index] -= length


@pytest.mark.parametrize("remembered_bytes", [0, 5_000, 1 << 20])
def test_cached_token_ids_are_consistent_across_batches(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(tokenizing, "_MAX_SEGMENTS", 4)
    caching_encoder = tokenizing._Encoder(get_tokenizer_path())
    encode = load_encoder()
    batches = [
        [generate_text(30, n), generate_text(30, n // 2), EDGE_CASE_ROWS[3][1]]
        for n in range(12)
    ]
    for texts in [[""], *batches, [" "], batches[0]]:
        actual = caching_encoder.encode(pa.array(texts)).to_pylist()
        assert actual == [tokenizing.ids_to_bytes(*encode(text)[:-1]) for text in texts]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_sequences_preserve_all_chunks_of_edge_case_documents(spark, name):
    chunks_df = chunk_documents(
        documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(name), 64, END
    )
    packed_df = pack_pieces(chunks_df, 64, pieces_per_group=300)
    actual_chunks = Counter()
    for sequence in assemble_sequences(packed_df, 64, PAD).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.length :] == [PAD] * (64 - sequence.length)
        ends = [*sequence.offsets[1:], sequence.length]
        for doc_id, start, end in zip(sequence.doc_ids, sequence.offsets, ends):
            actual_chunks[doc_id, tuple(ids[start:end])] += 1
    encoded = zip(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS),
        map(load_encoder(name), (t for _, t in EDGE_CASE_ROWS)),
    )
    expected_chunks = (
        (doc_id, tuple(ids[i : i + 64]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 64)
    )
    assert actual_chunks == Counter(expected_chunks)


def test_packs_longest_chunks_first_and_breaks_ties_by_doc_id(spark):
    rows = [
        (doc_id, 0, length, "old") for doc_id, length in enumerate([2, 5, 7, 5, 3, 8])
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, offset string"
    )
    packed_df = pack_pieces(chunks_df, 10).select("sequence_id", "offset", "doc_id")
    assert collect_sorted_rows(packed_df) == [
        (0, 0, 5),
        (0, 8, 0),
        (1, 0, 2),
        (1, 7, 4),
        (2, 0, 1),
        (2, 5, 3),
    ]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(chunks_df, 6)


def test_empty_input_returns_empty_manifest(spark):
    assert queries.build_packing_manifest(documents(spark, [])).count() == 0


def test_sample_packing_preserves_all_tokens_with_high_utilization(spark):
    encode = load_encoder()
    ids_by_doc = {
        row["doc_id"]: encode(row["text"]) for row in read_sample_rows("documents")
    }
    chunks = queries.packed_documents(spark, SAMPLE_DIR).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        doc_lengths[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start :][: chunk.length], "<u4")
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 4096
    assert sum(sequence_lengths.values()) > 0.99 * 4096 * len(sequence_lengths)
