"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillflow.llm.arrays import sizes_to_offsets, find_positions

_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 2_000_000


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        encoded = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encoded]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class WordEncoder(TextEncoder):
    """Caches token ids per word. Only for tokenizers that drop and never span whitespace."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and caching any words not yet cached."""
        cache_indices = find_positions(distinct_words, self._words)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            np.asarray(words).tolist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int32), np.arange(len(words) + 1)
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
