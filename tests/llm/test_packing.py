"""Tests for sequence packing, checked against whole-document tokenization."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from maisonry.llm.encoder import Encoder
from maisonry.llm.packing import assemble_sequences, pack_pieces
from maisonry.llm.queries import PACKING_TOKENIZER, packed_pieces, get_vocabulary_path
from tests.llm.corpus import make_documents_df, edge_case_rows, read_sample_rows
from tests.support import collect_dicts, collect_tuples

_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　a1é.'«—",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "日本",
    "🙂",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_vocabulary_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    assert encoder.token_bytes is not None
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [[*part.tolist(), 1] for part in np.split(token_ids, offsets[1:-1])] == [
        encode_with_eos(tokenizer, t) for t in texts
    ]


def test_sample_packs_every_token_once_without_gaps(spark, sample, tokenizer):
    expected_ids = {
        doc_id: encode_with_eos(tokenizer, text)
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    }
    position, packed_counts = 0, Counter()
    for piece in sorted(
        collect_dicts(packed_pieces(spark, sample)),
        key=lambda p: (p["sequence_id"], p["offset"]),
    ):
        token_ids = expected_ids[piece["doc_id"]]
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 2048)
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert 0 < piece["length"] <= 2048 - piece["offset"]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4")
        )
        position += piece["length"]
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected_ids.items()
    }


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    pieces_df = pack_pieces(
        make_documents_df(spark, edge_case_rows()),
        get_vocabulary_path(name),
        length=100,
    )
    unpacked = []
    for sequence in sorted(
        collect_dicts(assemble_sequences(pieces_df, 100)),
        key=lambda row: row["sequence_id"],
    ):
        for boundary in sequence["boundaries"]:
            if boundary["start"] == 0:
                unpacked.append([boundary["doc_id"]])
            unpacked[-1] += sequence["input_ids"][boundary["offset"] :][
                : boundary["length"]
            ]
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    assert Counter(map(tuple, unpacked)) == Counter(
        (doc_id, *encode_with_eos(reference_tokenizer, text))
        for doc_id, text in edge_case_rows()
    )


@pytest.mark.parametrize(
    "count, last", [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, last):
    pieces_df = pack_pieces(
        make_documents_df(spark, ((n, "") for n in range(count))),
        get_vocabulary_path(PACKING_TOKENIZER),
        8,
    )
    assert collect_tuples(
        assemble_sequences(pieces_df, 8, pad_id=9), "sequence_id", "input_ids"
    ) == [(0, [1] * 8), (1, last)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(
            assemble_sequences(
                pack_pieces(
                    make_documents_df(spark, []), get_vocabulary_path(PACKING_TOKENIZER)
                )
            )
        )
        == []
    )
