"""Byte-level BPE encoding and decoding of a text column. Both are narrow transformations with no shuffle.

A vocabulary maps each token to its rank, which serves as both its id and its merge priority.
"""

import base64
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from metropanel.files import HadoopFileSystem
from metropanel.llm.columns import (
    map_batches,
    map_values,
    utf8_bytes,
    with_struct_fields,
)
from metropanel.llm.transducer import (
    ID_BYTES,
    SINGLE_BYTES,
    MergeRules,
    MergeTransducer,
    IncrementalUtf8Decoder,
)

# Letter and number code points added after Unicode 16. Tokenizers built on that version treat them as neither
# letters nor numbers. The pattern does the same, even if the regex package ships newer Unicode tables.
LATER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_LATER = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), LATER_CODE_POINTS
)
LETTER = rf"[\p{{L}}--[{_LATER}]]"
NUMBER = rf"[\p{{N}}--[{_LATER}]]"
# Pre-tokenizer: English contractions and runs of letters, digits, symbols or whitespace. Tokens never span matches.
SPLIT_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?[^\s{LETTER}{NUMBER}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)
MAX_CACHED_WORDS = 200_000
MAX_CACHED_WORD_LENGTH = 64
TOKENS_PER_CHUNK = 4096
UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
_IS_ASCII_LETTER = np.array([byte.isalpha() for byte in SINGLE_BYTES])

Vocabulary = Mapping[bytes, int]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file with one base64 token and its rank per line. Only the driver needs access to the file."""
    lines = (
        line.split()
        for line in HadoopFileSystem(spark, path).read_text(path).splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def with_token_ids(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Each match of ``SPLIT_PATTERN`` is encoded independently.

    Null text is treated as empty, special tokens are encoded as ordinary text, and invalid UTF-8 is replaced
    with U+FFFD. Letter and number classes follow Unicode 16.
    """
    encoded = documents.withColumn(
        "token_ids", map_batches(Encoder(vocabulary), utf8_bytes(text), "array<int>")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def with_decoded_text(
    documents: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``.

    A null array decodes to an empty string. Null ids, out-of-vocabulary ids and invalid UTF-8 sequences
    decode to U+FFFD.
    """
    return documents.withColumn(
        "decoded_text", map_values(Decoder(vocabulary), col(ids), "string", _read_ids)
    )


def with_round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_text` in one Python worker per task instead of two."""
    encode = Encoder(vocabulary)
    decode = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        decoded = pa.array([decode(_read_ids(row_ids)) for row_ids in ids], pa.string())
        columns = {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "decoded_text": decoded,
        }
        return pa.record_batch(columns).to_struct_array()

    result_schema = (
        "struct<token_ids: array<int>, n_tokens: long, decoded_text: string>"
    )
    return with_struct_fields(
        documents, map_batches(encode_and_decode, utf8_bytes(text), result_schema)
    )


class Encoder:
    """Encodes batches of texts as token ids. Most words repeat, so their encodings are kept in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = MergeRules(vocabulary)
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._merges)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        encodings = [
            self._remembered.get(word) or self._encode(word)
            for word in dict_encoded.dictionary.to_numpy(False)
        ]
        packed = pa.array(encodings, pa.large_binary()).take(dict_encoded.indices)
        id_offsets = _offsets(packed) // ID_BYTES
        ids = np.frombuffer(packed.buffers()[2], "<i4", id_offsets[-1])
        return pa.ListArray.from_arrays(id_offsets[word_offsets], ids)

    def _encode(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.removeprefix(" ").isalpha():
            ids = self._transducer.encode(word)
        else:
            ids = b"".join(
                [
                    self._transducer.encode(piece.encode())
                    for piece in SPLIT_PATTERN.findall(text)
                ]
            )
        if (
            len(self._remembered) < MAX_CACHED_WORDS
            and len(word) <= MAX_CACHED_WORD_LENGTH
        ):
            self._remembered[word] = ids
        return ids


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = np.full(max(vocabulary.values()) + 2, UNKNOWN_TOKEN, object)
        for token, rank in vocabulary.items():
            self._tokens[rank] = token

    def stream(
        self, ids: Sequence[int], tokens_per_chunk: int = TOKENS_PER_CHUNK
    ) -> Iterator[str]:
        """Yield decoded text in chunks. A character that spans tokens is emitted with the chunk that completes it."""
        utf8_decoder = IncrementalUtf8Decoder()
        clipped_ids = np.clip(ids, -1, len(self._tokens) - 1)
        for start in range(0, len(ids), tokens_per_chunk):
            yield utf8_decoder.feed(
                b"".join(
                    self._tokens[clipped_ids[start : start + tokens_per_chunk]].tolist()
                )
            )
        yield utf8_decoder.finish()

    def __call__(self, ids: Sequence[int]) -> str:
        return "".join(self.stream(ids))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe pre-token boundaries. Return the words and each text's word offset, plus the end offset.

    In ASCII text, a pre-token always starts at a space adjacent to a visible character and after a run of letters.
    ``SPLIT_PATTERN`` never looks past these boundaries.
    """
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    text_offsets = _offsets(texts)
    is_visible = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
    is_letter = np.pad(_IS_ASCII_LETTER[data], 1)
    ends_letter_run = is_letter[:-2] & ~is_letter[1:-1] & (data <= ord("~"))
    is_boundary = np.append(
        (data == ord(" ")) & (is_visible[:-2] | is_visible[2:]) | ends_letter_run, True
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, text_offsets)


def _offsets(values: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.binary_length(values), dtype=np.int64))


def _read_ids(ids: pa.ListScalar) -> np.ndarray:
    if not ids.is_valid:
        return np.empty(0, np.int32)
    return (
        ids.values.fill_null(-1) if ids.values.null_count else ids.values
    ).to_numpy()
