"""Batch text encoding with a ``tokenizers`` file, using a word-level cache to avoid re-encoding repeated words."""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from firmwatch.functions.text import UNICODE_WHITESPACE
from firmwatch.llm.arrays import (
    make_byte_class,
    byte_class_mask,
    interleave_by_mask,
    list_array,
    get_list_buffers,
    counts_to_offsets,
    get_text_buffers,
    slice_texts,
)
from firmwatch.llm.piece_cache import PieceCache

# Larger slices contain more duplicates of each word, so they deduplicate better.
ENCODER_SLICE_BYTES = 2**22

# The tokenizers library uses on the order of a hundred bytes per token, so limit the input size per call.
_BYTES_PER_ENCODE_CALL = 2**16

_ID_LIST_TYPE = pa.list_(pa.uint32())

# The only custom split pattern known never to merge a word with the whitespace or punctuation that follows it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_PUNCTUATION = ",.!?"
_PUNCTUATION_BYTES = make_byte_class(_PUNCTUATION.encode())
_LETTER_BYTES = make_byte_class(string.ascii_letters.encode())
_SEPARATOR_BYTES = make_byte_class(b" \n")
_NON_SPACE_END_BYTES = make_byte_class(
    set(range(33, 256)) - {space.encode()[-1] for space in UNICODE_WHITESPACE}
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Tokenizer wrapper for use in Spark tasks, without added special tokens, padding or truncation.

    The file is read on the driver and broadcast, so executors need no local copy. If the tokenizer is known to
    treat words independently, texts are split into words and each worker keeps a bounded cache of their ids.
    Otherwise texts are encoded whole. Both paths produce the same ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self.by_word = _treats_words_independently(config)
        token_byte_lengths = _get_token_byte_lengths(config) if self.by_word else None
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, token_byte_lengths, PieceCache())
        )

    @property
    def tokenizer(self) -> Tokenizer:
        return self._shared.value[0]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into it."""
        encoded, piece_indices, offsets = self._pieces(texts)
        ids, piece_offsets = get_list_buffers(encoded.take(piece_indices))
        return ids, piece_offsets[offsets]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        encoded, piece_indices, offsets = self._pieces(texts)
        return np.diff(
            counts_to_offsets(encoded.value_lengths().to_numpy()[piece_indices])[
                offsets
            ]
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the ids of the distinct pieces, each piece's dictionary index, and each text's offset in pieces."""
        data, text_offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[1:-1] = (
                byte_class_mask(data, _NON_SPACE_END_BYTES)[:-1]
                & byte_class_mask(data, _SEPARATOR_BYTES)[1:]
            )
            is_boundary[1:-1] |= (
                byte_class_mask(data, _LETTER_BYTES)[:-1]
                & byte_class_mask(data, _PUNCTUATION_BYTES)[1:]
            )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        *_, cache = self._shared.value
        return (
            cache.ids(pieces.dictionary, self._encoded),
            pieces.indices.to_numpy(),
            np.searchsorted(piece_offsets, text_offsets),
        )

    def _encoded(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece with the tokenizer, which is twice as fast on concatenated text as on separate pieces.

        Pieces are concatenated only if the resulting text would split back into the same pieces.
        """
        tokenizer, token_byte_lengths, _ = self._shared.value
        if token_byte_lengths is None:
            return _encode_separately(tokenizer, pieces)
        data, offsets = get_text_buffers(pieces)
        can_concat = (
            byte_class_mask(data, _SEPARATOR_BYTES)[offsets[:-1]]
            & byte_class_mask(data, _NON_SPACE_END_BYTES)[offsets[1:] - 1]
        )
        concat_ids = _encode_concatenated(
            tokenizer, pieces.filter(can_concat), token_byte_lengths
        )
        return interleave_by_mask(
            can_concat,
            concat_ids,
            _encode_separately(tokenizer, pieces.filter(~can_concat)),
        )


def _encode_separately(tokenizer: Tokenizer, pieces: pa.Array) -> pa.ListArray:
    id_arrays = [pa.array([], _ID_LIST_TYPE)]
    for span in slice_texts(pieces, _BYTES_PER_ENCODE_CALL):
        words = pieces[span].to_numpy(zero_copy_only=False).tolist()
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        id_arrays.append(list_array(offsets, np.array(encoding.ids, np.uint32)))
    return pa.concat_arrays(id_arrays)


def _encode_concatenated(
    tokenizer: Tokenizer, pieces: pa.Array, token_byte_lengths: np.ndarray
) -> pa.ListArray:
    """Encode the pieces as one text, then split the ids back into pieces using each token's byte length."""
    id_arrays = [pa.array([], _ID_LIST_TYPE)]
    for span in slice_texts(pieces, _BYTES_PER_ENCODE_CALL):
        data, offsets = get_text_buffers(pieces[span])
        ids = np.array(
            tokenizer.encode_batch_fast([data.decode()], add_special_tokens=False)[
                0
            ].ids,
            np.uint32,
        )
        id_arrays.append(
            list_array(
                np.searchsorted(counts_to_offsets(token_byte_lengths[ids]), offsets),
                ids,
            )
        )
    return pa.concat_arrays(id_arrays)


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless the tokens preserve the input byte for byte."""
    model = config["model"]
    preserves_bytes = (
        not config["normalizer"] and config["pre_tokenizer"]["type"] == "ByteLevel"
    )
    is_plain_bpe = model["type"] == "BPE" and not (
        model["continuing_subword_prefix"] or model["end_of_word_suffix"]
    )
    if not (
        preserves_bytes
        and is_plain_bpe
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    for token in config["added_tokens"]:
        byte_length = len(token["content"].encode())
        if lengths.setdefault(token["id"], byte_length) != byte_length:
            return None
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _treats_words_independently(config: dict) -> bool:
    """Check that no tokenizer step uses context across a word boundary marked by whitespace or punctuation."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def is_word_local(step: dict) -> bool:
        collapses_whitespace = step == {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return collapses_whitespace or step["type"] in ("NFC", "NFD", "Lowercase")

    def is_plain_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_words(step: dict) -> bool:
        word_split_step = {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return step == word_split_step or (
            is_plain_byte_level(step) and step["use_regex"]
        )

    def is_split_safe(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and set(token["content"]).isdisjoint(
            UNICODE_WHITESPACE + _PUNCTUATION
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        any(map(splits_words, pre_tokenizers[:1]))
        and all(map(is_plain_byte_level, pre_tokenizers[1:]))
        and all(map(is_word_local, get_steps(config["normalizer"], "normalizers")))
        and all(map(is_split_safe, config["added_tokens"]))
    )
