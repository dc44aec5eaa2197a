"""SentencePiece encoding and decoding, with the same results as the ``sentencepiece`` library.

Only the configuration typical of language models is supported: BPE with byte fallback, no
normalisation and a leading space (dummy prefix). Other models are rejected. Rows are processed
independently, without a shuffle.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from chronodim.llm.batches import (
    to_binary_array,
    offsets_from_counts,
    byte_view,
    split_before_spaces,
    to_list_array,
    text_slices,
)
from chronodim.llm.runtime import ship_package
from chronodim.llm.tokens.backtracking import BacktrackingEncoder
from chronodim.llm.tokens.vocabulary import broadcast_vocabulary, vectorize_with_cache

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
ID_BYTES = 4

_NON_SPACE_MASK = np.arange(256) != ord(" ")
_ESCAPED_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")
# Detects unsupported models: normalisation, space removal or other splits change its encoding.
_PROBE_TEXT = "  Unbelievably ﬁne ①,\tnaïve  tokenisation\n of 12345 𝔘nits  "


def encode_pieces(
    docs: DataFrame,
    model_file: Path | str,
    text: str = "text",
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add each full text's token ``ids``, including BOS and EOS, and their count ``n_tokens``.

    A null text is treated as empty and yields only the BOS and EOS ids.

    Args:
        packed: Return ``ids`` as one binary value of little-endian unsigned 32-bit integers, the
            format training jobs read, instead of as an array.
        decoded: Also add ``decoded``, the text that the ids decode to.
    """
    get_codec = _make_codec_loader(docs.sparkSession, model_file)
    fields = {"ids": "binary" if packed else "array<int>", "n_tokens": "long"}
    if decoded:
        fields["decoded"] = "string"

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            ids, offsets = get_codec().encode(texts)
            if packed:
                columns = [
                    to_binary_array(ids.view(np.uint8), offsets * ID_BYTES).cast(
                        pa.binary()
                    )
                ]
            else:
                columns = [to_list_array(ids, offsets)]
            columns.append(pa.array(np.diff(offsets)))
            if decoded:
                columns.append(get_codec().decode(ids, offsets))
            yield pa.StructArray.from_arrays(columns, list(fields))

    result = encode_udf(text)
    return docs.withColumns({name: result[name] for name in fields})


def decode_pieces(
    docs: DataFrame, model_file: Path | str, ids: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from an array of token ids.

    A null array decodes to an empty string and null ids are skipped. An out-of-vocabulary id
    raises an error.
    """
    get_codec = _make_codec_loader(docs.sparkSession, model_file)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = offsets_from_counts(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            )
            yield get_codec().decode(batch.flatten().to_numpy(), offsets)

    return docs.withColumn("decoded", decode_udf(array_compact(ids)))


class _PackedIds(dict):
    """Maps pieces to packed ids. Unknown characters fall back to the ids of their UTF-8 bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: list[int]):
        super().__init__((piece, _pack_id(piece_id)) for piece, piece_id in ids.items())
        self._of_byte = [_pack_id(piece_id) for piece_id in byte_ids]

    def __missing__(self, character: str) -> bytes:
        return b"".join(self._of_byte[byte] for byte in character.encode())


class PieceCodec:
    """Encodes and decodes batches, represented as a flat array of ids with per-text offsets."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        ids, byte_ids, surfaces = {}, [], []
        for piece_id in range(len(sp)):
            piece = sp.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if sp.is_byte(piece_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(piece_id)
            elif sp.is_control(piece_id) or sp.is_unknown(piece_id):
                surfaces.append(sp.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = piece_id
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in ids)
        if (
            len(byte_ids) != 256
            or has_multiword_pieces
            or min(sp.bos_id(), sp.eos_id()) < 0
        ):
            raise ValueError(
                "the model needs byte fallback, begin and end ids, and word splits"
            )

        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_byte = np.isin(np.arange(len(sp)), byte_ids)
        word_start_ids = [
            piece_id for piece, piece_id in ids.items() if piece.startswith(" ")
        ]
        self._starts_word = np.isin(np.arange(len(sp)), word_start_ids)
        self._begin, self._end = sp.bos_id(), sp.eos_id()
        self._packed = _PackedIds(ids, byte_ids)
        self._encoder = BacktrackingEncoder(
            {p: sp.get_score(i) for p, i in ids.items()}
        )
        self._encode_words = vectorize_with_cache(self._encode_word)
        if self.encode(pa.array([_PROBE_TEXT]))[0][1:-1].tolist() != sp.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                "the model must be BPE, with a leading space and no normalisation"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts. Pieces never span words, so each distinct word is encoded once."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        words, word_offsets = split_before_spaces(prefixed, _NON_SPACE_MASK)
        encoded = pa.array(self._encode_words(words.dictionary), pa.large_binary())
        data, byte_offsets = byte_view(encoded.take(words.indices))
        offsets = byte_offsets[word_offsets] // ID_BYTES
        boundaries = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        ids = np.insert(
            data.view("<i4"), boundaries, np.tile([self._begin, self._end], len(texts))
        )
        return ids, offsets + 2 * np.arange(len(offsets))

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self._packed.__getitem__, self._encoder.split(word)))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to texts, stripping the leading space added during encoding."""
        return pa.array(
            [self._decode_text(ids[a:b]) for a, b in pairwise(offsets)], pa.string()
        )

    def _decode_text(self, ids: np.ndarray) -> str:
        data, offsets = byte_view(self._surfaces.take(ids))
        if not len(data):
            return ""
        # Only consecutive byte ids form characters, so an id with no surface text ends the run.
        run_ends = offsets[1:-1][
            self._is_byte[ids[:-1]] & (offsets[1:-1] == offsets[2:])
        ]
        text = "".join(
            _decode_utf8_lenient(run.tobytes()) for run in np.split(data, run_ends)
        )
        first_nonempty_id = ids[np.searchsorted(offsets, 0, side="right") - 1]
        return text[1:] if self._starts_word[first_nonempty_id] else text


def _decode_utf8_lenient(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return _ESCAPED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", escaped)


def _pack_id(piece_id: int) -> bytes:
    return piece_id.to_bytes(ID_BYTES, "little")


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _make_codec_loader(
    spark: SparkSession, model_file: Path | str
) -> Callable[[], PieceCodec]:
    """Validate the model on the driver and return a loader for each worker's cached codec."""
    model = Path(model_file).read_bytes()
    _get_codec(model)
    ship_package(spark)
    broadcast = broadcast_vocabulary(spark.sparkContext, model)
    return lambda: _get_codec(broadcast.value)
