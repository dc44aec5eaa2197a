import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chronodim.llm.batches import offsets_from_counts
from chronodim.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL
from chronodim.llm.tokens.backtracking import BacktrackingEncoder
from chronodim.llm.tokens.counts import TokenCounter, count_tokens
from chronodim.llm.tokens.pieces import PieceCodec, decode_pieces, encode_pieces
from chronodim.llm.tokens.vocabulary import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *"   \n\t\r 　\x85\x00'sa1é世😀𝔘▁�!<|>",
    *[
        "'ll",
        "'re",
        "the",
        "ing",
        "aaaa",
        "12345",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "é",
    ],
    *[" " * 17, "-" * 40, "x" * 90],
]


def make_random_texts(count, fragment_limit):
    """Generate synthetic texts from fragments that are hard to tokenize."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(BYTE_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(vocabulary_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(vocabulary_path(PIECE_MODEL).read_bytes())


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(2, 1), (50, 35), (97, 40), (10_000, 100)]
)
def test_token_counts_are_independent_of_chunk_boundaries(
    library_count, chunk_chars, overlap
):
    texts = [
        *make_random_texts(120, 80),
        "a" * 3000,
        " " * 999 + "a",
        "'" * 500 + "s" * 9,
        "'s" * 300,
    ]
    counter = TokenCounter(
        vocabulary_path(BYTE_TOKENIZER).read_bytes(), chunk_chars, overlap
    )
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_long_text_is_encoded_in_chunks(library_count, monkeypatch):
    counter = TokenCounter(vocabulary_path(BYTE_TOKENIZER).read_bytes(), 1000, 100)
    original_encode, chunk_sizes = counter._encode, []
    monkeypatch.setattr(
        counter,
        "_encode",
        lambda text, start, end: chunk_sizes.append(end - start)
        or original_encode(text, start, end),
    )
    assert counter.count(pa.array([generate_prose(1, 5000)]))[0] == library_count(
        generate_prose(1, 5000)
    )
    assert max(chunk_sizes) == 1000


def test_count_tokens_handles_edge_cases_on_spark(library_count):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000), "one"]
    docs_df = with_clashing_columns(documents(texts), "n_tokens")
    counts_df = count_tokens(docs_df, vocabulary_path(BYTE_TOKENIZER))
    assert column(counts_df, "n_tokens") == list(map(library_count, texts))
    assert counts_df.columns == docs_df.columns


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents([]), vocabulary_path("word_bpe_49k.json"))


def test_encoder_backtracks_when_longest_match_conflicts_with_merge_order():
    encoder = BacktrackingEncoder({"cd": -1, "ab": -2, "abc": -3, "xyz": -4})
    assert [encoder.split(word) for word in ("abc", "abcd", "xyz", "")] == [
        ["abc"],
        ["ab", "cd"],
        ["x", "y", "z"],
        [],
    ]


def test_encoding_matches_sentencepiece(library, codec):
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    rng = random.Random(0)
    concatenated_pieces = ["".join(rng.choices(pieces, k=8)) for _ in range(1500)]
    texts = [
        *make_random_texts(400, 40),
        *concatenated_pieces,
        *(" " * n + "a" * (n % 2) for n in range(70)),
    ]
    ids, offsets = codec.encode(pa.array(texts))
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [row_ids.tolist() for row_ids in np.split(ids, offsets[1:-1])] == expected
    assert codec.decode(ids, offsets).to_pylist() == library.decode(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(library, codec):
    rng = random.Random(0)
    byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in " é▁😀".encode()]
    candidate_ids = [0, 1, 2, *byte_ids, *library.piece_to_id(["▁", "▁▁", "▁a", "a"])]
    rows = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)]
    ids = np.array([token_id for row in rows for token_id in row])
    decoded = codec.decode(ids, offsets_from_counts(list(map(len, rows))))
    assert decoded.to_pylist() == [library.decode(row) for row in rows]


def test_encode_decode_round_trips_edge_cases_on_spark(library):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 400_000), "z" * 50_000]
    model_path = vocabulary_path(PIECE_MODEL)
    expected_texts = [text or "" for text in texts]
    expected_ids = library.encode(expected_texts, add_bos=True, add_eos=True)
    docs_df = with_clashing_columns(documents(texts), "ids", "decoded")

    table = (
        decode_pieces(encode_pieces(docs_df, model_path), model_path)
        .toArrow()
        .sort_by("doc_id")
    )
    assert (table["ids"].to_pylist(), table["decoded"].to_pylist()) == (
        expected_ids,
        expected_texts,
    )
    packed_df = encode_pieces(docs_df, model_path, packed=True, decoded=True)
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in column(packed_df, "ids")
    ] == expected_ids
    assert get_physical_plan(packed_df).count("encoding(") == 1
