"""Token ids of whole texts, with the work done once per distinct word."""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words longer than this are encoded each time; the others are remembered.
LONGEST_KEPT = 64
#: The memory starts anew beyond this many words.
MOST_KEPT = 500_000
#: Where the signs that end a word can be a word of their own without changing any id.
_SIGNS = re.compile(r"([!#$%&*,.:;?])(?<=[a-zß-öø-ÿ].)(?=[!#$%&*,.:;?]*(?:[ \n]|\Z))")
#: Texts with these are not lower-cased beforehand: special tokens, and letters whose lower case depends on others.
_CASED = ("<|", "Σ", "İ", "\u212a")


class WordTokenizer:
    """Encode texts to little-endian unsigned 32-bit ids.

    For vocabularies that ignore case, whose pieces never span white space and end each
    word with ``</w>``: there a text's ids are those of its words in order.  ``folder``
    defaults to the environment's TOKENIZER_DIR and is read where the tokenizer is built,
    that is on the executor.
    """

    def __init__(self, file: str, folder: str | None = None):
        self._tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        # Whole words of lower-case letters need no rules for case, forms and word limits.
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._ids: dict[str, bytes] = {"": b""}
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    @property
    def size(self) -> int:
        return len(self._ends)

    def _encode_each(self, words: list[str]) -> list[bytes]:
        made = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(m.ids, dtype="<u4").tobytes() for m in made]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """As one text, which is faster; each word of letters has one piece that ends it."""
        text = " ".join(words)
        plain = text == text.lower() and unicodedata.is_normalized("NFC", text)
        made = (self._letters if plain else self._tokenizer).encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(made[0].ids, dtype="<u4")
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) != len(words):
            return self._encode_each(words)
        data, cuts = ids.tobytes(), (4 * ends).tolist()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        plain = [t if any(sign in t for sign in _CASED) else t.lower() for t in (text or "" for text in texts)]
        split = [_SIGNS.sub(r" \1", text).replace("\n", " ").split(" ") for text in plain]
        if len(self._ids) > MOST_KEPT:
            self._ids = {"": b""}
        known, passing = self._ids, {}
        new = [word for word in set().union(*split) if word not in known]
        for words, encode in (([w for w in new if w.isalpha()], self._encode_letters), ([w for w in new if not w.isalpha()], self._encode_each)):
            for start in range(0, len(words), 2000):
                part = words[start:start + 2000]
                for word, ids in zip(part, encode(part)):
                    (known if len(word) <= LONGEST_KEPT else passing)[word] = ids
        if passing:
            return [b"".join([known[w] if w in known else passing[w] for w in words]) for words in split]
        return [b"".join(map(known.__getitem__, words)) for words in split]
