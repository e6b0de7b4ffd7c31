"""Encode texts as token ids, serialized as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import re
import struct

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Maximum number of words cached per worker (about 100 MB).
_MAX_CACHED_WORDS = 700_000

# Latin letters and trailing punctuation. The two are cached separately, with letters lowercased.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")

# Detects tokenizers whose ids depend on case, whitespace or the text following a word.
_PROBE_TEXT = "  The Cat's 12 hats,\n\nTHE end.  It\tis (not) done!! Voilà, naïve; a b"


class TextEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so gives the same output.

    Caching applies to tokenizers that lowercase the text and split on whitespace and punctuation
    before applying merges. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self.by_words = self._word_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, adding no special tokens. Nulls are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.by_words:
            return self._word_by_word(texts).to_pylist()
        return list(map(self._whole, texts.to_pylist()))

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        get_cached = self._known.get
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            [get_cached(word) or self._new_word(word) for word in unique_words],
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    def _new_word(self, word: str) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word):
            return self._remembered(match[1].lower()) + self._remembered(match[2])
        return self._remembered(word)

    def _remembered(self, word: str) -> bytes:
        if (ids := self._known.get(word)) is None:
            ids = self._known[word] = self._whole(word)
        return ids

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)
