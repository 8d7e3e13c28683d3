"""A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file and vectorised over Arrow arrays.

Texts are split into chunks at whitespace, and each distinct chunk is normalised and pre-tokenized into
words once. BPE merges are then applied once per distinct word by `growthmart.llm.merge_trees`.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from growthmart.llm.batches import to_binary_array, to_flat_bytes, python_values
from growthmart.llm.merge_trees import MergeTable, merge_words

# The two supported pre-tokenizer patterns: attach a leading space to the next word, or drop whitespace.
_KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Latin text without combining marks is already in NFC, and all Unicode versions classify it identically.
_NON_LATIN_PATTERN = r"[^\x00-\x{17F}]"

# Bytes that map to their own code point in a vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Tokenizer:
    """Encodes and decodes like the ``tokenizers`` library, without special token insertion, truncation or padding.

    ``path`` is read on the driver; a relative path is resolved against ``$TOKENIZER_DIR`` if that is
    set. Files that specify unsupported steps are rejected.
    """

    def __init__(self, path: str) -> None:
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        content = file.read_bytes()
        spec = json.loads(content)
        model = spec["model"]
        self.version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:8]}"

        pattern = _get_word_pattern(spec)
        _validate_spec(spec, pattern)
        self._words = regex.compile(pattern)
        self._lowers = {"type": "Lowercase"} in _flatten_steps(spec["normalizer"])
        self._normalizer = tokenizers.Tokenizer.from_buffer(content).normalizer
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_chars = _bytes_to_unicode()
        self._byte_ids = np.array([vocabulary[char] for char in byte_chars])
        self._last_byte_ids = np.array(
            [vocabulary[char + suffix] for char in byte_chars]
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )

        self._restores_bytes = spec["decoder"] is not None
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        id_to_token = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._restores_bytes and {*token} <= char_to_byte.keys()
                else token
            )
            for token, token_id in (vocabulary | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode each UTF-8 text as token ids. Nulls are treated as empty, and invalid bytes as U+FFFD."""
        data, offsets = to_flat_bytes(texts)
        # Splitting is safe where whitespace follows a visible character: no word or normalisation spans that boundary.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            ((data[1:] == 0x20) | (data[1:] == 0x0A))
            & (data[:-1] > 0x20)
            & (data[:-1] < 0x7F)
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()

        words_by_chunk = self._split(_decode_utf8_lossy(chunks.dictionary))
        words = words_by_chunk.values.dictionary_encode()
        ids_by_chunk = _gather_and_concat(
            self._merge(words.dictionary), words.indices, words_by_chunk.offsets
        )
        return _gather_and_concat(
            ids_by_chunk, chunks.indices, np.searchsorted(chunk_offsets, offsets)
        )

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Unknown ids are skipped."""
        tokens = self._spellings.take(
            np.minimum(ids.values.to_numpy(), len(self._spellings) - 1)
        )
        offsets = ids.offsets.to_numpy()
        unknown_indices = (
            pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        )
        known_tokens = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), tokens.drop_null()
        )
        return _decode_utf8_lossy(
            pc.binary_join(
                known_tokens,
                pa.scalar(b"" if self._restores_bytes else b" ", tokens.type),
            )
        )

    def _split(self, chunks: pa.Array) -> pa.LargeListArray:
        """Split each chunk into normalised words."""
        fallback_mask = pc.match_substring_regex(
            chunks, "|".join(filter(None, [_NON_LATIN_PATTERN, self._added_pattern]))
        )
        find_words = self._words.findall
        normalize_case = str.lower if self._lowers else str
        words = [
            (
                self._split_unusual(chunk)
                if needs_fallback
                else find_words(normalize_case(chunk))
            )
            for chunk, needs_fallback in zip(
                python_values(chunks), python_values(fallback_mask).tolist()
            )
        ]
        return pa.array(words, pa.large_list(pa.large_string()))

    def _split_unusual(self, chunk: str) -> list[str]:
        """Split out added tokens and delegate the rest to ``tokenizers``, whose Unicode tables define word boundaries."""
        words = []
        for part in (
            re.split(f"({self._added_pattern})", chunk) if self._added else [chunk]
        ):
            if part in self._added:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _merge(self, words: pa.Array) -> pa.LargeListArray:
        """Apply BPE merges and return the token ids of each word."""
        added_indices = pc.index_in(words, pa.array(list(self._added), words.type))
        data, offsets = to_flat_bytes(pc.if_else(added_indices.is_valid(), "?", words))
        symbols = self._byte_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._last_byte_ids[data[last_positions]]
        symbols[last_positions[python_values(added_indices.is_valid())]] = np.take(
            [*self._added.values()], added_indices.drop_null()
        )
        ids, offsets = merge_words(symbols, offsets, self._merges)
        return pa.LargeListArray.from_arrays(offsets, ids.astype(np.uint32))


def _gather_and_concat(
    lists: pa.LargeListArray, indices: pa.Array, offsets: pa.Array | np.ndarray
) -> pa.LargeListArray:
    """Gather ``lists`` at ``indices`` and concatenate each group between consecutive ``offsets`` into one list."""
    gathered = lists.take(indices)
    return pa.LargeListArray.from_arrays(
        gathered.offsets.take(offsets), gathered.values
    )


def _decode_utf8_lossy(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in python_values(values)],
            pa.large_string(),
        )


def _bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each of the 256 byte values."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    return [
        chr(byte if byte in _PRINTABLE else 256 + non_printable.index(byte))
        for byte in range(256)
    ]


def _flatten_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, which may be absent, a single step or a sequence."""
    return (
        []
        if component is None
        else component.get("normalizers", component.get("pretokenizers", [component]))
    )


def _get_word_pattern(spec: dict) -> str:
    match _flatten_steps(spec["pre_tokenizer"]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _KEEP_WHITESPACE_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _DROP_WHITESPACE_PATTERN
        ):
            return _DROP_WHITESPACE_PATTERN
    raise ValueError(f"unsupported pre-tokenizer: {spec['pre_tokenizer']}")


def _validate_spec(spec: dict, pattern: str) -> None:
    model = spec["model"]
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *[_COLLAPSE_WHITESPACE_STEP] * (pattern == _DROP_WHITESPACE_PATTERN),
    ]
    unsupported = [
        *[model["type"]] * (model["type"] != "BPE"),
        *filter(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        *[
            step
            for step in _flatten_steps(spec["normalizer"])
            if step not in supported_normalizers
        ],
        *[
            step
            for step in _flatten_steps(spec["decoder"])
            if step["type"] != "ByteLevel"
        ],
        *[
            token
            for token in spec["added_tokens"]
            if any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            or regex.fullmatch(rf"(?s){pattern}|.*\s.*", token["content"])
        ],
    ]
    if unsupported:
        raise ValueError(f"unsupported in a tokenizer file: {unsupported}")
