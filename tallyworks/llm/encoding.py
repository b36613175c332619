"""Batch text encoding with a ``tokenizers`` file, several times faster than encoding each text."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyworks.errors import ConfigError
from tallyworks.llm.batches import chunks, strings_from_buffers, get_text_buffers

# Larger batches save work because each distinct word is encoded only once per batch.
_CHUNKS_PER_BATCH = 10
_MAX_TOKENIZER_BYTES = 64 << 20
_PIECES_PER_CALL = 512
_WHITE_SPACE = r"[\x00-\x20\x{85}\x{180E}\p{Z}]"


def tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a tokenizer file. Executors get it serialized and don't need the file."""
    if Path(path).stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ConfigError(f"{path} is too large for a tokenizer file")
    return Encoder(Path(path).read_text("utf-8"))


class EncodedBatch(NamedTuple):
    """Rows and their token ids, where row ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray


class TokenSpans(NamedTuple):
    """Start and end character offsets of each token within a batch's concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode`` with ``add_special_tokens=False``.

    Byte-level BPE never merges across word boundaries. For these tokenizers, texts are split at
    word boundaries, each distinct piece is encoded once, and each text's tokens are reassembled
    from its pieces. Other tokenizers fall back to encoding each text individually.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        vocab_size = max(vocabulary.values()) + 1
        self.id_type = pa.uint16() if vocab_size <= 1 << 16 else pa.uint32()
        self._piecewise = _respects_word_boundaries(json.loads(tokenizer_json))
        # A byte-level vocabulary maps each byte to one character; added tokens are plain text.
        self._token_bytes = np.zeros(vocab_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Yield the input rows in small chunks, with the token ids of their ``text`` column."""
        if self._piecewise:
            for chunk_group in batched(chunks(batches), _CHUNKS_PER_BATCH):
                yield from self._encode_together(chunk_group)
            return
        for chunk in chunks(batches):
            id_lists = self._one_by_one(chunk["text"])
            yield EncodedBatch(
                chunk, id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
            )

    def spans(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, TokenSpans]]:
        """Yield the input rows in small chunks, with the character spans of their tokens.

        A token that covers part of a multi-byte character spans the whole character.
        """
        if not self._piecewise:
            return (
                (chunk, self._reported_spans(chunk["text"]))
                for chunk in chunks(batches)
            )
        return (
            (encoded.rows, self._measured_spans(encoded))
            for encoded in self.encode(batches)
        )

    def _reported_spans(self, texts: pa.Array) -> TokenSpans:
        spans, text_start = [], 0
        for text in texts.to_pylist():
            offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
            spans.append(np.array(offsets, np.int32).reshape(-1, 2) + text_start)
            text_start += len(text)
        return TokenSpans(*np.concatenate(spans).T)

    def _measured_spans(self, encoded: EncodedBatch) -> TokenSpans:
        byte_lengths = self._token_bytes[encoded.ids]
        byte_ends = np.cumsum(byte_lengths, dtype=np.int32)
        data, _ = get_text_buffers(encoded.rows["text"])
        cumulative_chars = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
        return TokenSpans(
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    def _encode_together(
        self, chunk_group: Sequence[pa.RecordBatch]
    ) -> Iterator[EncodedBatch]:
        pieces, offsets_by_chunk = [], []
        for chunk in chunk_group:
            data, offsets = get_text_buffers(chunk["text"])
            boundaries = _find_word_boundaries(data, offsets)
            pieces.append(strings_from_buffers(data, boundaries))
            offsets_by_chunk.append(np.searchsorted(boundaries, offsets))
        pieces = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        ids_by_piece = self._encode_pieces(pieces.dictionary)
        codes = pieces.indices
        for chunk, piece_offsets in zip(chunk_group, offsets_by_chunk):
            id_lists = ids_by_piece.take(codes[: piece_offsets[-1]])
            codes = codes[piece_offsets[-1] :]
            yield EncodedBatch(
                chunk,
                id_lists.values.to_numpy(),
                id_lists.offsets.to_numpy()[piece_offsets],
            )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(self.id_type))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Space-prefixed words are concatenated for speed."""
        is_word = pc.and_not(
            pc.starts_with(pieces, " "),
            pc.match_substring_regex(pieces, f"{_WHITE_SPACE}$"),
        )
        data, offsets = get_text_buffers(pieces.filter(is_word))
        word_batches = strings_from_buffers(
            data, np.append(offsets[:-1:_PIECES_PER_CALL], offsets[-1])
        )
        token_ids = self._one_by_one(word_batches).values
        byte_ends = np.cumsum(self._token_bytes[token_ids.to_numpy()])
        token_offsets = np.searchsorted(byte_ends, offsets, "right").astype(np.int32)
        word_tokens = pa.ListArray.from_arrays(token_offsets, token_ids)
        other_tokens = self._one_by_one(pieces.filter(pc.invert(is_word)))
        words_first_order = np.argsort(
            ~is_word.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([word_tokens, other_tokens]).take(
            np.argsort(words_first_order)
        )


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether a tokenizer is lossless and splits wherever :func:`_find_word_boundaries` does."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(map(config.get, ("normalizer", "post_processor")))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or set(token["content"]) & set(" \n,.")
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries and word ends before a space, newline, comma or period."""
    is_visible = data > 0x20
    # Non-ASCII whitespace is a 2-byte sequence starting with C2 or a 3-byte one starting with E1-E3.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    prev_lower = data[:-1] | 0x20
    next_bytes = data[1:]
    is_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
