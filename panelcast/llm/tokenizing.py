"""Text tokenization with a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelcast.llm.words import lengths_to_offsets, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 6 << 20
_TEXTS_PER_CALL = 32
_WORDS_PER_RUN = 128
# Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
_SEPARATOR = 0xFF

# Byte-level BPE alphabet: printable bytes map to themselves, the rest to code points from U+0100.
_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
BYTE_TO_UNICODE = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")


def read_tokenizer(path: str | os.PathLike | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, by default the byte-level BPE in TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    return file.read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that matches the tokenizer's ids with ``add_special_tokens=False``.

    A plain byte-level BPE never merges across word boundaries, so texts are split at those
    boundaries and the ids of each segment are stored in a bounded cache. For any other tokenizer,
    texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text token counts. Texts must not be null."""
        if self._by_word:
            segments, text_offsets = _split_segments(texts)
            encoded = self._encode_segments(segments)
        else:
            encoded = _encode(self._tokenizer, texts)
            text_offsets = np.arange(len(texts) + 1)
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[text_offsets]
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        dict_array = segments.dictionary_encode()
        dict_indices = (
            pc.index_in(self._known, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            dict_array.dictionary.take(cache_misses), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        words, other_segments = (
            dict_array.dictionary.take(cache_misses[mask])
            for mask in (is_plain, ~is_plain)
        )
        new_indices = np.concatenate([cache_misses[is_plain], cache_misses[~is_plain]])
        cache_indices[new_indices] = len(self._known) + np.arange(len(new_indices))

        cache_keys = pa.concat_arrays([self._known, words, other_segments])
        new_ids = [self._encode_words(words), _encode(self._tokenizer, other_segments)]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if cache_keys.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_ids = cache_keys, ids
        return ids.take(cache_indices[dict_array.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode batches of plain words directly with the model, as they need no pre-tokenization.

        Words are delimited by a byte that never occurs in UTF-8 text or in any BPE merge.
        """
        data, offsets = utf8_bytes(words)
        codepoints = BYTE_TO_UNICODE[np.insert(data, offsets[1:], _SEPARATOR)]
        joined = codepoints.tobytes().decode("utf-16le")
        boundaries = [
            *(offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_RUN].tolist(),
            len(joined),
        ]
        batches = pa.array(
            [joined[start:stop] for start, stop in zip(boundaries, boundaries[1:])],
            pa.string(),
        )
        ids = _encode(Tokenizer(self._tokenizer.model), batches).flatten().to_numpy()
        is_separator = ids == self._tokenizer.token_to_id(chr(_SEPARATOR))
        counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), ids[~is_separator]
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    # Disable tokenizer parallelism by default: a Spark task gets one core regardless of the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, counts = [np.empty(0, np.uint32)], []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = (
            texts.slice(start, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        batch_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        counts += map(len, batch_ids)
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.array(counts)), np.concatenate(ids)
    )


def _respects_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if chr(_SEPARATOR) in token]
        == [chr(_SEPARATOR)]
        and not any(
            re.search(r"[\s.,]", token["content"])
            or any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            for token in definition.get("added_tokens", [])
        )
    )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments, returning the segments and per-text offsets into them.

    The last offset is the total segment count. Splits occur before a space or newline that follows
    a character known not to be whitespace, after such a newline if an ASCII letter follows, and
    between an ASCII letter and a period or comma.
    """
    data, offsets = utf8_bytes(texts)
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    curr_byte = data[2:]
    follows_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte > 0xC2) & (lead_byte < 0xE0)
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = follows_non_space & (
        (curr_byte == ord(" ")) | (curr_byte == ord("\n"))
    )
    is_boundary[2:-1] |= is_boundary[1:-2] & (prev_byte == ord("\n")) & is_letter[2:]
    is_boundary[2:-1] |= is_letter[1:-1] & (
        (curr_byte == ord(".")) | (curr_byte == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, offsets)
