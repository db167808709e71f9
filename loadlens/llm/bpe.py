"""Encode texts and decode token ids using a byte-level BPE tokenizer file.

Each task pre-tokenises a batch of texts into words and encodes each distinct word once, using
:mod:`loadlens.llm.merges`. No shuffle is needed, and the broadcast size is bounded by the vocabulary size.
"""

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadlens.llm.frames import named
from loadlens.llm.merges import BASE_TOKENS, Merges
from loadlens.llm.texts import (
    NUMBER,
    SPACE,
    ConcatenatedTexts,
    mark_run_starts,
    with_text_columns,
)
from loadlens.runtime import ship_package

_SLICE_BYTES = 2 << 20

# Byte-level vocabularies map these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 0x100)
)

# Normaliser and word pattern of lowercasing tokenizers, which _pre_tokenize_lowercase applies to whole batches.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_FROM_COMBINING_MARKS_ON = re.compile(f"[^\\x00-{chr(0x2FF)}]")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_OF).encode("latin-1")


def _is_normalized(text: str) -> bool:
    """Check that a text is NFC-normalised and contains only code points assigned in Python's Unicode database."""
    if text.isascii() or not _FROM_COMBINING_MARKS_ON.search(text):
        return True
    return unicodedata.is_normalized("NFC", text) and "Cn" not in map(
        unicodedata.category, set(text)
    )


def _pre_tokenize_lowercase(texts: Sequence[str]) -> pa.ListArray:
    """Lowercase NFC-normalised texts and split them into words. The Greek final sigma rule is not applied."""
    joined = ConcatenatedTexts(
        [text.replace("Σ", "σ").lower().encode() for text in texts]
    )
    data = np.frombuffer(joined.content, np.uint8)
    char_classes = joined.kinds()
    is_word_start = mark_run_starts(char_classes) | (
        (char_classes == NUMBER) & (data & 0xC0 != 0x80)
    )
    for contraction in _CONTRACTION.finditer(joined.content):
        if is_word_start[contraction.start()]:
            is_word_start[contraction.start() + 1], is_word_start[contraction.end()] = (
                False,
                True,
            )
    in_word = char_classes != SPACE
    offsets = np.flatnonzero(np.append(is_word_start[in_word], True)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])]
    text_offsets = np.searchsorted(
        np.flatnonzero(is_word_start & in_word), joined.text_starts
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        text_offsets, pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    pre_tokenizer_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    unsupported_features = {
        "a model other than BPE": model["type"] != "BPE",
        "words that are not bytes": "ByteLevel" not in pre_tokenizer_types,
        "dropout, a prefix or whole-word lookup": any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "added tokens that depend on their surroundings": any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or (token["normalized"] and spec["normalizer"])
            for token in spec["added_tokens"]
        ),
        "a decoder other than ByteLevel": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
    }
    if found := [
        feature for feature, present in unsupported_features.items() if present
    ]:
        raise ValueError(f"Cannot use a tokenizer with {', '.join(found)}.")


class Vocabulary:
    """Encoding and decoding state for executors, loaded from a JSON file in the ``tokenizers`` library format."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_bytes())
        _check_supported(spec)
        model = spec["model"]
        empty_model_spec = spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_spec))
        self._normalizer = tokenizer.normalizer
        self._cutter = tokenizer.pre_tokenizer
        steps = (spec["normalizer"] or {}).get("normalizers"), spec[
            "pre_tokenizer"
        ].get("pretokenizers")
        self._lowers = steps == (_LOWERCASE_NORMALIZERS, _PRE_TOKENIZERS)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._suffix = model["end_of_word_suffix"] or ""
        alphabet = [
            chr(code_point) for code_point in sorted(_BYTE_OF, key=_BYTE_OF.get)
        ]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = [
            *alphabet,
            *(char + self._suffix for char in alphabet),
            *map("".join, merges),
        ]
        token_to_idx = {token: idx for idx, token in reversed(list(enumerate(tokens)))}
        pairs = [(token_to_idx[left], token_to_idx[right]) for left, right in merges]
        if any(
            max(pair) >= idx or token_to_idx[tokens[idx]] != idx
            for idx, pair in enumerate(pairs, BASE_TOKENS)
        ):
            raise ValueError("Every token must come from one merge of earlier tokens.")
        self._merges = Merges(pairs)
        self._ids = np.array([model["vocab"][token] for token in tokens], np.int32)

        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in model["vocab"].items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_texts = [self._around_added.split(text) for text in texts]
        words = self._cut([segment for parts in split_texts for segment in parts[::2]])
        word_dict = words.flatten().dictionary_encode()
        encoded = self._encode_words(word_dict.dictionary).take(word_dict.indices)
        segment_ends = encoded.offsets.to_numpy()[words.offsets.to_numpy()[1:]]

        # An added token follows every segment except the last one in each text.
        last_segments = np.cumsum([len(parts) // 2 + 1 for parts in split_texts]) - 1
        added_ids = [
            self._added[token] for parts in split_texts for token in parts[1::2]
        ]
        ids = np.insert(
            encoded.flatten().to_numpy(),
            np.delete(segment_ends, last_segments),
            added_ids,
        )
        text_ends = (
            segment_ends[last_segments] + last_segments - np.arange(len(split_texts))
        )
        return pa.ListArray.from_arrays(np.append(0, text_ends).astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        offsets -= np.searchsorted(
            pc.indices_nonzero(token_bytes.is_null()).to_numpy(), offsets
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), token_bytes.drop_null()),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _cut(self, texts: Sequence[str]) -> pa.ListArray:
        runs = groupby(texts, key=lambda text: self._lowers and _is_normalized(text))
        return pa.concat_arrays(
            [
                (_pre_tokenize_lowercase if use_fast_path else self._cut_singly)(
                    list(run)
                )
                for use_fast_path, run in runs
            ]
        )

    def _cut_singly(self, texts: Sequence[str]) -> pa.ListArray:
        """Split arbitrary texts into words, one text at a time, using the configured normaliser and pre-tokeniser."""
        normalized = (
            map(self._normalizer.normalize_str, texts)
            if self._normalizer is not None
            else texts
        )
        words = [
            [_token_to_bytes(word) for word, _ in self._cutter.pre_tokenize_str(text)]
            for text in normalized
        ]
        return pa.array(words, pa.list_(pa.binary()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        offsets = np.append(0, np.cumsum(lengths))
        symbols = np.frombuffer(
            words.buffers()[2] or b"", np.uint8, offsets[-1]
        ).astype(np.int32)
        if self._suffix:
            symbols[offsets[1:] - 1] += 256
        encoding = self._merges.encode(symbols, lengths)
        token_positions = np.flatnonzero(encoding >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, offsets).astype(np.int32),
            self._ids[encoding[token_positions]],
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and, if ``round_trip`` is set, the ``decoded`` text, overwriting columns with those names.

    The ids match the ``tokenizers`` library's output without added special tokens, truncation or padding; a special
    token appearing in a text is mapped to its id. Texts and words of any length are fully encoded, and null text
    produces no ids. All rows are preserved, including duplicates, so empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts.to_pylist())
        return [ids, broadcast_vocab.value.decode(ids)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return with_text_columns(docs, text_col, encode_batch, schema, _SLICE_BYTES)


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``. A null list decodes to an empty string, and null or unknown ids are skipped."""
    ship_package(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_vocab.value.decode, batches)

    return encoded_df.withColumn("decoded", decode_batches(named(ids_col)))
