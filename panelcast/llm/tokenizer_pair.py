"""Paired byte-level BPE (A) and SentencePiece (B) tokenizers, with token-to-bytes mappings."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from panelcast.llm.tokenizing import BYTE_TO_UNICODE, Encoder, read_tokenizer
from panelcast.llm.words import concat_runs, pack_runs, utf8_bytes

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

_PIECE_SPACE = "▁"
_REMEMBERED_BYTES = 16 << 20
_WORD_IDS = pa.schema({"word": pa.string(), "ids": pa.large_list(pa.uint32())})


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray

    def only(self, mask: np.ndarray) -> Tokens:
        """Keep the tokens of texts selected by ``mask``; other texts remain with a zero count."""
        return Tokens(self.ids[np.repeat(mask, self.counts)], self.counts * mask)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token id to token bytes."""

    entries: pa.Array

    def __len__(self) -> int:
        return len(self.entries)

    def sizes(self, tokens: Tokens) -> np.ndarray:
        """Return the byte length of each token."""
        return pc.binary_length(self.entries).to_numpy().take(tokens.ids)

    def texts(self, tokens: Tokens) -> pa.Array:
        """Decode each text's tokens to bytes."""
        return concat_runs(self.entries.take(tokens.ids), tokens.counts)

    def pack(self, tokens: Tokens) -> pa.Array:
        """Serialize each text's ids as little-endian uint16 if the vocabulary fits, else uint32."""
        return pack_runs(tokens.ids.astype(self._id_type), tokens.counts)

    def unpack(self, packed: pa.Array) -> Tokens:
        """Deserialize the output of ``pack``."""
        data, offsets = utf8_bytes(packed)
        ids = data.view(self._id_type)
        return Tokens(ids, np.diff(offsets) // ids.itemsize)

    @property
    def _id_type(self) -> str:
        return "<u2" if len(self) <= 1 << 16 else "<u4"


class PieceEncoder:
    """Caching encoder that matches SentencePiece's ids for texts that round-trip losslessly.

    If no piece spans a word boundary, texts are split into words, whose ids are stored in a bounded
    cache. Splitting also keeps the model's merge queue small on very long texts. Otherwise, texts
    are encoded whole.
    """

    def __init__(self, model: bytes, vocabulary: Vocabulary) -> None:
        self._model = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._by_word = not pc.any(
            pc.match_substring_regex(vocabulary.entries, "[^ ] ")
        ).as_py()
        self._known = _WORD_IDS.empty_table()

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode texts that already include the leading space the model would add."""
        words, text_offsets = (
            _split_at_spaces(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        dict_array = words.dictionary_encode()
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        return Tokens(
            encoded.flatten().to_numpy(),
            np.diff(encoded.offsets.to_numpy()[text_offsets]),
        )

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        cached = self._known.filter(pc.is_in(self._known["word"], distinct))
        new_words = distinct.filter(pc.invert(pc.is_in(distinct, cached["word"])))
        unprefixed = [word[1:] for word in new_words.to_numpy(zero_copy_only=False)]
        new_entries = pa.table(
            [new_words, self._model.encode(unprefixed) if unprefixed else []],
            schema=_WORD_IDS,
        )
        if self._known.nbytes + new_entries.nbytes <= _REMEMBERED_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cached, new_entries])
        return (
            lookup["ids"].take(pc.index_in(distinct, lookup["word"])).combine_chunks()
        )


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized definitions of both tokenizers, shipped with each task, and their vocabularies."""

    a_definition: str
    b_model: bytes
    a: Vocabulary
    b: Vocabulary

    @classmethod
    def read(
        cls,
        a_path: str | os.PathLike | None = None,
        b_path: str | os.PathLike | None = None,
    ) -> TokenizerPair:
        """Read a ``tokenizers`` file and a SentencePiece model, by default from TOKENIZER_DIR."""
        b_file = Path(b_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_PIECE_MODEL)
        # Clear the added tokens so that their strings are encoded as ordinary text.
        definition = json.loads(read_tokenizer(a_path)) | {"added_tokens": []}
        model = b_file.read_bytes()
        return cls(
            json.dumps(definition),
            model,
            _build_byte_level_vocabulary(definition),
            _build_sentencepiece_vocabulary(model),
        )

    def encoder(self) -> Callable[[pa.Array], tuple[Tokens, Tokens]]:
        """Load the tokenizers and return a function that encodes texts with both.

        B prepends a space to each text, so A's input gets the same prefix. A text yields no tokens
        unless both encodings decode back to exactly the prefixed text.
        """
        a_encoder = Encoder(self.a_definition)
        b_encoder = PieceEncoder(self.b_model, self.b)

        def encode(texts: pa.Array) -> tuple[Tokens, Tokens]:
            prefixed = pc.binary_join_element_wise(" ", texts, "")
            a_tokens = Tokens(*a_encoder.encode(prefixed))
            b_tokens = b_encoder.encode(prefixed)
            expected = prefixed.cast(pa.binary())
            is_lossless = pc.and_(
                pc.equal(self.a.texts(a_tokens), expected),
                pc.equal(self.b.texts(b_tokens), expected),
            )
            is_lossless = is_lossless.to_numpy(zero_copy_only=False)
            return a_tokens.only(is_lossless), b_tokens.only(is_lossless)

        return encode


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, returning the words and per-text offsets into them.

    The last offset is the total word count. A single trailing space stays attached to its word,
    because the model produces no id for it on its own.
    """
    data, offsets = utf8_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _build_byte_level_vocabulary(definition: dict) -> Vocabulary:
    unicode_to_byte = {
        codepoint: byte for byte, codepoint in enumerate(BYTE_TO_UNICODE.tolist())
    }
    id_to_token = {
        token_id: token for token, token_id in definition["model"]["vocab"].items()
    }
    tokens = (id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1))
    decoded = [
        token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]
    return Vocabulary(pa.array(decoded, pa.binary()))


def _build_sentencepiece_vocabulary(model: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_PIECE_SPACE, " ").encode()

    return Vocabulary(
        pa.array(map(decode_token, range(processor.vocab_size())), pa.binary())
    )
