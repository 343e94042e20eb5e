"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from metropanel.llm import queries, tokens
from metropanel.llm.tokens import (
    Decoder,
    Encoder,
    read_vocabulary,
    with_decoded_text,
    with_token_ids,
)
from metropanel.llm.transducer import (
    ID_BYTES,
    SINGLE_BYTES,
    MergeRules,
    MergeTransducer,
    IncrementalUtf8Decoder,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    make_numbered_documents,
    get_executed_plan,
    make_prose,
)

BYTE_RANKS = {byte: rank for rank, byte in enumerate(SINGLE_BYTES)}
TRICKY_PARTS = [
    *" \n\t\r'stlaA1.=é\x1c\x7f\x85\u00a0\u2028\u0301²😀漢",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
]
PUBLISHED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TRICKY_TEXT = st.lists(st.sampled_from(TRICKY_PARTS), max_size=30).map("".join)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def make_reference_encoder(vocabulary, pattern=PUBLISHED_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.default_vocabulary(spark)


@pytest.fixture(
    scope="module", params=[queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(spark, request):
    ranks = read_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(ranks), make_reference_encoder(ranks)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text() | TRICKY_TEXT, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    encoder, reference_encoder = encoders
    assert encoder(pa.array([text.encode() for text in texts])).to_pylist() == [
        reference_encoder(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_character_classes(encoders):
    encoder, reference_encoder = encoders
    chars = map(chr, [*range(0x3100), *range(0x10000, 0x40000, 97)])
    texts = [f"a{char}'s {char}{char} 1{char}\n\n{char}." for char in chars]
    assert encoder(pa.array([text.encode() for text in texts])).to_pylist() == [
        reference_encoder(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("own", "published"),
    [(tokens.LETTER, r"\p{L}"), (tokens.NUMBER, r"\p{N}")],
    ids=["L", "N"],
)
def test_character_classes_match_tiktoken_for_all_code_points(own, published):
    chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    assert set(regex.findall(own, chars, regex.VERSION1)) == set(
        bytes(make_reference_encoder(BYTE_RANKS, published)(chars)).decode()
    )


@pytest.mark.parametrize("most_arcs", [7, 10_000])
def test_transducer_matches_tiktoken_for_dense_synthetic_vocabularies(most_arcs):
    rng = random.Random(most_arcs)
    for _ in range(30):
        ranks, tokens = dict(BYTE_RANKS), [b"a", b"b", b"c"]
        for _ in range(40):
            pair = rng.choices(tokens, k=2)
            if make_reference_encoder(ranks)(b"".join(pair).decode()) == [
                ranks[token] for token in pair
            ]:
                tokens.append(b"".join(pair))
                ranks[tokens[-1]] = len(ranks)
        ranks.setdefault(b"cabcabca", len(ranks))
        transducer = MergeTransducer(MergeRules(ranks), most_arcs)
        reference_encoder = make_reference_encoder(ranks)
        for piece in [
            b"cabcabca",
            *(b"".join(rng.choices(tokens, k=rng.randint(1, 15))) for _ in range(50)),
        ]:
            assert np.frombuffer(
                transducer.encode(piece), "<i4"
            ).tolist() == reference_encoder(piece.decode())


def test_lookahead_is_bounded_for_long_pieces(vocabulary):
    transducer = MergeTransducer(MergeRules(vocabulary))
    for piece in (
        b"a" * 50_000,
        b"=" * 50_000,
        bytes(random.Random(1).choices(b"etaoin", k=20_000)),
    ):
        transducer.encode(piece)
    assert max(map(len, transducer._endings)) <= 16 * ID_BYTES


def test_rejects_ranks_with_missing_bytes_or_invalid_merge_order():
    with pytest.raises(ValueError, match="256 bytes"):
        MergeRules({b"a": 0})
    with pytest.raises(ValueError, match="no merge order"):
        MergeRules({**BYTE_RANKS, b"abc": 256, b"ab": 257})


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)).map(b"".join),
    st.integers(1, 5),
)
def test_incremental_decoding_matches_full_decoding_for_any_chunk_size(
    data, chunk_size
):
    decoder = IncrementalUtf8Decoder()
    chunks = [
        decoder.feed(data[offset : offset + chunk_size])
        for offset in range(0, len(data), chunk_size)
    ]
    assert "".join(chunks) + decoder.finish() == data.decode(errors="replace")


def test_stream_emits_multibyte_character_on_its_final_token():
    assert list(
        Decoder(BYTE_RANKS).stream(list("a😀".encode()), tokens_per_chunk=1)
    ) == ["a", "", "", "", "😀", ""]


def test_edge_case_and_long_texts_round_trip_without_shuffle(vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        make_prose(1, 100_000, "xc"),
        "z" * 20_000,
    ]
    reference_encoder = make_reference_encoder(vocabulary)
    decoded_df = with_decoded_text(
        with_token_ids(
            with_extra_columns(make_numbered_documents(texts).coalesce(1)), vocabulary
        ),
        vocabulary,
    )
    assert collect_sorted(
        decoded_df, "doc_id", "token_ids", "n_tokens", "decoded_text"
    ) == [
        (
            doc_id,
            reference_encoder(text or ""),
            len(reference_encoder(text or "")),
            text or "",
        )
        for doc_id, text in enumerate(texts)
    ]
    round_trip_df = tokens.with_round_trip(
        make_numbered_documents(texts).coalesce(1), vocabulary
    )
    assert collect_sorted(round_trip_df) == collect_sorted(
        decoded_df, *round_trip_df.columns
    )
    assert_extra_columns_preserved(decoded_df, "token_ids", "n_tokens")
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert (
        with_decoded_text(
            with_token_ids(make_numbered_documents([]), BYTE_RANKS), BYTE_RANKS
        ).collect()
        == []
    )


def test_undecodable_token_ids_become_replacement_characters():
    token_ids_df = make_df(
        "row int, token_ids array<int>",
        enumerate([None, [], [97, None, -5, 999, 98], [0xC3]]),
    )
    decoded = collect_sorted(
        with_decoded_text(token_ids_df, BYTE_RANKS), "row", "decoded_text"
    )
    assert decoded == list(enumerate(["", "", "a\ufffd\ufffd\ufffdb", "\ufffd"]))


def test_query_digests_match_tiktoken(spark, small_data, vocabulary):
    def compute_digests(text):
        token_ids = reference_encoder(text)
        return len(token_ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )

    reference_encoder = make_reference_encoder(vocabulary)
    documents_df = spark.read.parquet(f"{small_data}/documents.parquet")
    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in collect_sorted(documents_df, "doc_id", "text")
    ]
    assert collect_sorted(queries.token_digests(spark, small_data)) == expected
