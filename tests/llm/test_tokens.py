"""Tests for pre-token caching, token counts and sequence packing against full-text encoding by the tokenizer libraries."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm.batches import hash_strings
from tallyway.llm.hash_table import HashTable
from tallyway.llm.packing import choose_cuts, pack_sequences
from tallyway.llm.pretokens import CachingEncoder, Vocabulary
from tallyway.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    packed_pieces,
    token_counts,
    tokenizer_path,
)
from tallyway.llm.token_counts import with_token_counts
from tests.llm.support import EDGE_CASE_ROWS, generate_text, read_input_rows
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2028\u3000▁a1.é日😀",
    "  ",
    "\n\n",
    "'s",
    " the",
    "<s>",
    "<|endoftext|>",
]


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [PACKING_TOKENIZER, COUNTING_TOKENIZER, "word_bpe_49k.json"]
)
def test_pretoken_encoding_matches_full_text_encoding_when_cache_overflows(name):
    encode = load_reference_encoder(name)
    caching_encoder = CachingEncoder(Vocabulary.load(tokenizer_path(name)), capacity=20)

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
            | st.text(),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        pretokens = caching_encoder.vocabulary.split(pa.array(texts, pa.string()))
        distinct, codes = pretokens.distinct()
        ids = caching_encoder.encode(distinct, hash_strings(distinct, 0)).take(codes)
        ids_by_text = [
            ids[start:stop].flatten().to_pylist()
            for start, stop in itertools.pairwise(pretokens.offsets)
        ]
        assert ids_by_text == [encode(text) for text in texts]

    assert_matches_reference()


def test_fast_encoder_matches_reference_on_all_supported_characters():
    vocabulary = Vocabulary.load(tokenizer_path(PACKING_TOKENIZER))
    texts = [
        f"a{char}a {char}{char} 1{char}1 .{char}.\n\n{char}'s"
        for char in map(chr, range(0x900))
    ]
    assert len(vocabulary.ranks) == 50_256
    assert vocabulary.encoder()(texts).to_pylist() == list(
        map(load_reference_encoder(PACKING_TOKENIZER), texts)
    )


def test_rejects_tokenizer_that_merges_across_whitespace(tmp_path):
    vocabulary = {"f": 0, " ": 1, "f ": 2}
    tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, [("f", " ")])).save(
        str(tmp_path / "across.json")
    )
    with pytest.raises(ValueError, match="across white space"):
        Vocabulary.load(str(tmp_path / "across.json"))


def test_hash_table_handles_collisions_at_full_capacity():
    table = HashTable.empty(100)
    keys = np.arange(100, dtype=np.uint64) * len(table.keys) + 140
    table.put(keys, np.arange(100))
    assert table.get(np.append(keys, keys + 1)).tolist() == [*range(100), *[-1] * 100]


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    encode = load_reference_encoder(COUNTING_TOKENIZER)
    counts = [
        (i, len((text or "").encode()), len(encode(text or "")))
        for i, text in read_input_rows(corpus_dir)
    ]
    assert_same_rows(
        token_counts(spark, corpus_dir), [(*row, row[-1] > 4096) for row in counts]
    )


def test_token_counts_do_not_depend_on_broadcast_table_size(corpus):
    encode = load_reference_encoder(PACKING_TOKENIZER)
    rows = [*EDGE_CASE_ROWS, *((i, generate_text(i)) for i in range(100))]
    counts_df = with_token_counts(
        corpus(rows), tokenizer_path(PACKING_TOKENIZER), max_frequent=8
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(row[0], len(encode(row[1] or ""))) for row in rows],
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 30])),
        min_size=1,
        max_size=40,
    )
)
def test_choose_cuts_minimizes_total_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = np.array([0, *(cost for _, cost in steps)])
    min_costs = [0]
    for position, penalty in zip(positions[1:], penalties[1:]):
        min_costs.append(
            penalty
            + min(
                cost + 10 - (position - start)
                for start, cost in zip(positions, min_costs)
                if position - start <= 10
            )
        )
    cuts = choose_cuts(positions, penalties, window=10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and np.diff(cuts).max() <= 10
    assert (10 - np.diff(cuts)).sum() + penalties[
        np.searchsorted(positions, cuts)
    ].sum() == min_costs[-1]


def test_every_token_is_packed_into_exactly_one_piece(spark, corpus_dir):
    encode = load_reference_encoder(PACKING_TOKENIZER)
    pieces = packed_pieces(spark, corpus_dir).orderBy("sequence_id", "offset").collect()
    sequence_lengths, documents = Counter(), []
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        documents += [[]] * (piece.start == 0)
        documents[-1].append(piece)

    unmatched_encodings = defaultdict(list)
    for doc_id, text in read_input_rows(corpus_dir):
        unmatched_encodings[doc_id].append(
            np.array([*encode(text or ""), 1], "<u4").tobytes()
        )
    for doc_pieces in documents:
        assert [piece.start for piece in doc_pieces[1:]] + [
            doc_pieces[0].doc_tokens
        ] == [piece.start + piece.length for piece in doc_pieces]
        checksums = [
            (piece.ids_crc32, slice(4 * piece.start, 4 * (piece.start + piece.length)))
            for piece in doc_pieces
        ]
        candidates = (
            ids
            for ids in unmatched_encodings[doc_pieces[0].doc_id]
            if len(ids) == 4 * doc_pieces[0].doc_tokens
        )
        unmatched_encodings[doc_pieces[0].doc_id].remove(
            next(
                ids
                for ids in candidates
                if all(zlib.crc32(ids[span]) == crc for crc, span in checksums)
            )
        )
    assert not any(unmatched_encodings.values())
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.97 * 2048 * (len(sequence_lengths) - 1)


def test_packing_preserves_order_across_runs_and_splits_at_sentence_boundaries(corpus):
    encode, rows = load_reference_encoder(PACKING_TOKENIZER), [
        (i * i, generate_text(i, 9 * (1 + i % 11))) for i in range(300)
    ]
    rows += [(10**6, "the same row.")] * 2000

    def pack_rows(input_rows):
        return pack_sequences(
            corpus(input_rows),
            tokenizer_path(PACKING_TOKENIZER),
            1,
            window=256,
            run_bytes=10_000,
        )

    sequences = pack_rows(rows).orderBy("sequence_id").collect()
    ids_by_sequence = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert [token for ids in ids_by_sequence for token in ids] == [
        token for _, text in rows for token in (*encode(text), 1)
    ]
    assert {ids[-1] for ids in ids_by_sequence} == {1, *encode(".")}
    assert len({row.sequence_id >> 24 for row in sequences}) > 10
    assert pack_rows(rows[::-1]).orderBy("sequence_id").collect() == sequences
