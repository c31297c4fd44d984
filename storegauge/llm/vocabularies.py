"""A common interface to SentencePiece and byte-level tokenizers: text to ids, and id to bytes.

Both use a leading space, add no special tokens, and encode special-token strings as plain text.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storegauge.llm.tasks import stage_cache
from storegauge.llm.tokenizing import ID_TYPE, Encoding, WordCache

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SENTENCEPIECE_SPACE = "\u2581"


class TokenCodec(NamedTuple):
    """``spellings`` maps each token id to its bytes. ``encode`` returns the packed ids of each text,
    which must be either empty or a space followed by at least one character."""

    spellings: pa.Array
    encode: Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece ``.model`` file, or the ``.json`` file of a byte-level tokenizer.

    It is serialized to the executors with each task.
    """

    definition: bytes = field(repr=False)
    is_byte_level: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        return cls(Path(path).read_bytes(), is_byte_level=Path(path).suffix == ".json")

    def speller(self) -> TokenCodec:
        """Return the per-process codec, whose word cache is shared by tasks of the same stage."""
        return _get_cached_codec(self)


def pack_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array in which each row holds the values between two consecutive bounds."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary_array(
    array: pa.Array, dtype: np.dtype = np.dtype("u1")
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary or string array."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer((data or b"")[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // dtype.itemsize


def concat_binary_parts(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary parts between each pair of consecutive bounds into one row."""
    data, offsets = unpack_binary_array(parts)
    return pack_binary_array(data, offsets[bounds])


def _build_codec(vocabulary: Vocabulary) -> TokenCodec:
    build = (
        _build_byte_level_codec
        if vocabulary.is_byte_level
        else _build_sentencepiece_codec
    )
    return build(vocabulary.definition)


_get_cached_codec = stage_cache(_build_codec, size=2)


def _build_byte_level_codec(definition: bytes) -> TokenCodec:
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    char_to_byte = {chr(byte): bytes([byte]) for byte in _VISIBLE_BYTES}
    char_to_byte |= {
        chr(0x100 + i): bytes([byte]) for i, byte in enumerate(remapped_bytes)
    }
    vocab = Tokenizer.from_buffer(definition).get_vocab()
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        token_bytes[token_id] = b"".join(
            char_to_byte.get(char) or char.encode() for char in token
        )
    encoder = Encoding(definition.decode(), end_id=0, specials_as_text=True).encoder()

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [ids[:-1].tobytes() for ids in encoder.encode(texts)], pa.binary()
        )

    return TokenCodec(pa.array(token_bytes), encode)


def _build_sentencepiece_codec(definition: bytes) -> TokenCodec:
    model = SentencePieceProcessor(model_proto=definition)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]

    def encode_whole(texts: pa.Array) -> pa.Array:
        """Encode whole texts, dropping the leading space because the model adds its own."""
        return _encode_sentencepiece(
            model, [text[1:] for text in texts.to_pylist()], skipped=0
        )

    # Prefix each word with a newline so the model does not attach a leading space to the word.
    prefix_ids = model.encode("\n")
    cache = WordCache(
        lambda words: _encode_sentencepiece(
            model, [b"\n" + word for word in words], len(prefix_ids)
        )
    )
    can_split = np.zeros((256, 256), bool)
    can_split[:, :0x80] = True
    for left, right in {pair for token in token_bytes for pair in pairwise(token)}:
        can_split[left, right] = False

    def encode_by_word(texts: pa.Array) -> pa.Array:
        """Encode each distinct word once, which gives the same ids several times faster. A word
        ends before any ASCII character that never follows the preceding byte within a piece.
        """
        data, bounds = unpack_binary_array(
            pc.replace_substring(texts, _SENTENCEPIECE_SPACE, " ")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary_array(data, word_offsets).dictionary_encode()
        return concat_binary_parts(
            cache.ids_of(words.dictionary).take(words.indices),
            word_offsets.searchsorted(bounds),
        )

    preserves_whitespace = (
        b"".join(token_bytes[i] for i in model.encode("\n a  b ")) == b" \n a  b "
    )
    merges_newlines = any(b"\n" in token for token in token_bytes if len(token) > 1)
    can_encode_by_word = preserves_whitespace and not merges_newlines
    return TokenCodec(
        pa.array(token_bytes), encode_by_word if can_encode_by_word else encode_whole
    )


def _encode_sentencepiece(
    model: SentencePieceProcessor, texts: list[bytes], skipped: int
) -> pa.Array:
    encoded = model.encode([text.decode() for text in texts], num_threads=1)
    ids = pc.list_slice(pa.array(encoded, pa.list_(pa.uint32())), skipped)
    return pack_binary_array(ids.flatten().to_numpy(), ids.offsets.to_numpy())
