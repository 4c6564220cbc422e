"""Batch text encoding from a ``tokenizers`` definition, with caching so each distinct word is tokenized only once."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from maisonry.llm.batches import (
    array_from_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    run_start_mask,
)

_WORDS_PER_CALL = 256
# Words and their token ids are cached across batches until the cache reaches this size.
_MAX_CACHE_BYTES = 16 << 20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Produces the same ids as tokenizing each full text, without special tokens, truncation or padding.

    A plain byte-level tokenizer always starts a new word at a space followed by a non-whitespace character. Texts
    can therefore be split at those spaces, and their distinct words concatenated, without changing any token id.
    With any other tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.token_bytes = _get_token_byte_lengths(self._tokenizer)
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and the offset of each text's first id."""
        if self.token_bytes is None:
            return self._encode_each(texts)
        data, offsets = flatten_to_bytes(texts)
        word_offsets = np.sort(np.concatenate([offsets, _find_word_starts(data)]))
        word_offsets = word_offsets[run_start_mask(word_offsets)]
        words = array_from_bytes(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words``, tokenizing only cache misses."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as bytes. Words are tokenized in chunks, then separated using token byte lengths."""
        data, offsets = flatten_to_bytes(words)
        is_chunk_start = ~np.isin(offsets, _find_word_starts(data), kind="table")
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(
            array_from_bytes(data, offsets[is_chunk_start]).cast(pa.large_string())
        )
        return array_from_bytes(
            ids.view(np.uint8),
            4 * np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets),
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, "<u4")
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.zeros(0, "<u4"), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or ``None`` if this is not a plain byte-level tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            " " in t.content or t.lstrip or t.rstrip or t.single_word
            for t in added_tokens.values()
        )
    )
    if not is_plain_byte_level:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[space_offsets + 1]
    return space_offsets[
        (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
    ]
