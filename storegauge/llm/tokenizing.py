"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from storegauge.llm.rows import text_or_empty
from storegauge.llm.tasks import batch_by_weight, stage_cache

# The dtype of token ids packed into binary columns.
ID_TYPE = np.dtype("<u4")

_PUNCTUATION = b".,;:!?"
# Texts are always split between these two characters, so no word contains this sequence.
_SEPARATOR = "0;"
# Matches a UTF-8 leading byte whose character is guaranteed not to be whitespace.
_NON_SPACE_BYTE_PATTERN = rb"[!-~\xC3-\xE0\xE4-\xF4]"
# Pre-tokenization regex of tokenizers with end-of-word markers. Matches never contain whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTES_AT_ONCE = 1_000_000
_WORDS_PER_ENCODE_CALL = 200
_CACHE_BYTES = 45_000_000


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and end-of-document id, serialized to the executors with each task.

    If ``specials_as_text`` is set, special tokens that appear in a text are encoded as plain text.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, specials_as_text: bool = False
    ) -> "Encoding":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_as_text)

    @property
    def digest(self) -> str:
        return sha256(self.definition.encode()).hexdigest()

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose cache is shared by tasks of the same stage."""
        return _get_cached_encoder(self)


class Encoder:
    """Produces the same ids as the tokenizer, but encodes each distinct word only once.

    This is several times faster, and is correct as long as texts are split only at boundaries that
    no token can span. Tokenizers with no known safe boundaries fall back to encoding whole texts.
    """

    def __init__(self, encoding: Encoding):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = encoding.specials_as_text
        self._end = np.array([encoding.end_id], ID_TYPE)
        self.works_by_word = _splits_at_words(self._tokenizer)
        self._cache = WordCache(self._ask)
        # The tokenizer treats an added token as ending the preceding text, so it can't start a word.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        first_bytes = {re.escape(token.content.encode()[:1]) for token in added_tokens}
        self._word_start = (
            b"".join(b"(?!%s)" % byte for byte in first_bytes) + _NON_SPACE_BYTE_PATTERN
        )
        self.highest_id = max(encoding.end_id, *self._tokenizer.get_vocab().values())
        if self.works_by_word:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids followed by the end id, adding no other special tokens."""
        pending_ids = []
        for batch in batch_by_weight(
            self._passages(texts), _BYTES_AT_ONCE, lambda item: len(item[0]) + 100
        ):
            chunks, is_last_flags = zip(*batch)
            encoded = (
                self._by_word(chunks)
                if self.works_by_word
                else map(self._whole, chunks)
            )
            for ids, is_last in zip(encoded, is_last_flags):
                pending_ids.append(ids)
                if is_last:
                    yield np.concatenate([*pending_ids, self._end])
                    pending_ids = []
        pa.default_memory_pool().release_unused()

    def _passages(self, texts: pa.Array) -> Iterator[tuple[bytes, bool]]:
        """Yield ``(chunk, is_last)`` pairs for each text, splitting long ones at word boundaries."""
        space_before_word = re.compile(b" " + self._word_start)
        for text in texts:
            data, start = text.as_buffer().to_pybytes(), 0
            while self.works_by_word and (
                boundary := space_before_word.search(data, start + _BYTES_AT_ONCE)
            ):
                yield data[start : boundary.start()], False
                start = boundary.start()
            yield data[start:], True

    def _whole(self, text: bytes) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoded.ids, ID_TYPE)

    def _by_word(self, chunks: Sequence[bytes]) -> list[np.ndarray]:
        data = b"".join(chunks)
        bounds = np.cumsum([0, *map(len, chunks)])
        is_boundary = self._word_boundaries(np.frombuffer(data, np.uint8))
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        _, id_offsets, ids = (
            self._cache.ids_of(words.dictionary).take(words.indices).buffers()
        )
        chunk_offsets = np.frombuffer(id_offsets, np.int32)[
            word_offsets.searchsorted(bounds)
        ].tolist()
        return [
            np.frombuffer(ids[start:end], ID_TYPE)
            for start, end in pairwise(chunk_offsets)
        ]

    def _word_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: before the space preceding a word, between a word
        and its trailing punctuation, and after a single newline."""
        starts_word = _build_byte_mask(self._word_start).take(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[1:]
        punct_idx = np.flatnonzero(
            _build_byte_mask(b"[%s]" % _PUNCTUATION).take(data[1:])
        )
        is_boundary[
            punct_idx[_build_byte_mask(b"[a-zA-Z0-9]")[data[punct_idx]]] + 1
        ] = True
        newline_idx = np.flatnonzero(data[1:-1] == ord("\n"))
        is_boundary[
            newline_idx[
                _build_byte_mask(b"[!-~]")[data[newline_idx]]
                & starts_word[newline_idx + 2]
            ]
            + 2
        ] = True
        return is_boundary

    def _ask(self, words: list[bytes]) -> pa.Array:
        """Return each word's packed ids. Words are batched into one text to cut per-call cost."""
        separator = _SEPARATOR.encode()
        batch_starts = range(0, len(words), _WORDS_PER_ENCODE_CALL)
        texts = (
            separator.join([*words[i : i + _WORDS_PER_ENCODE_CALL], b""])
            for i in batch_starts
        )
        ids = np.concatenate(list(map(self._whole, texts)))
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        end_offsets = (
            np.flatnonzero(is_separator) - np.arange(len(words))
        ) * ID_TYPE.itemsize
        buffers = map(
            pa.py_buffer,
            [np.append(0, end_offsets).astype(np.int32), ids[~is_separator]],
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])


class WordCache:
    """Caches token ids for about a million words in flat arrays, at a quarter of a dict's memory."""

    def __init__(self, encode_words: Callable[[list[bytes]], pa.Array]):
        self._ask = encode_words
        self._words = self._ids = pa.array([b""])
        self._sorted_hashes = np.array([hash(b"")])
        self._places = np.zeros(1, np.int32)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of the given distinct words, encoding any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget_latest()
        word_bytes = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, word_bytes), np.int64, len(words))
        hash_order = hashes.argsort()
        slots = self._sorted_hashes.searchsorted(hashes[hash_order])
        indices = np.empty(len(words), np.int32)
        indices[hash_order] = self._places.take(slots, mode="clip")
        is_miss = np.array(pc.not_equal(self._words.take(indices), words), bool)[
            hash_order
        ]
        if len(misses := hash_order[is_miss]):
            indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._ask(word_bytes[misses].tolist())]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._sorted_hashes = np.insert(
                self._sorted_hashes, slots[is_miss], hashes[misses]
            )
            self._places = np.insert(self._places, slots[is_miss], indices[misses])
        return self._ids.take(indices)

    def _forget_latest(self) -> None:
        """Evict the newest quarter of the entries, since frequent words tend to be cached first."""
        keep_count = max(1, len(self._words) * 3 // 4)
        keep_mask = self._places < keep_count
        self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        self._sorted_hashes, self._places = (
            self._sorted_hashes[keep_mask],
            self._places[keep_mask],
        )


def valid_utf8_text() -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


_get_cached_encoder = stage_cache(Encoder)


@cache
def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    match _get_component_steps(tokenizer.pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported = True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel"},
        ]:
            is_supported = pattern == _WORD_END_PATTERN
        case _:
            is_supported = False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_bytes = "".join(token.content for token in added_tokens).encode()
    normalizers = _get_component_steps(tokenizer.normalizer, "normalizers")
    return (
        is_supported
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(token.content.endswith(_SEPARATOR[0]) for token in added_tokens)
        and set(added_bytes).isdisjoint(b" \n" + _PUNCTUATION)
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
    )


def _get_component_steps(component, sequence_key: str) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(sequence_key, [config])
