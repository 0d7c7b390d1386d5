"""Fast tokens of a lower-case vocabulary that drops white space and marks where words end.

A merge-rank encoder does the work several times faster than the tokenizer that the vocabulary
comes with. It knows no end-of-word marks, so each word keeps one space behind it, and tokens
that end a word hold that space too. No other token can, as white space is dropped.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: What the vocabulary parts from the letters around it: contractions, digits and runs of signs.
_NOT_LETTERS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
#: Most texts of Latin script have nothing but these, and a simpler pattern does for them.
_LATIN = re.compile(r"[\x00-\x1b\x20-\x7fÀ-ÖØ-öø-ÿ]*")
_LATIN_NOT_LETTERS = re.compile(r"'(?:[stmd]|re|ve|ll)|[0-9]|[^ 0-9a-zß-öø-ÿ]+")
#: Texts with these go to the tokenizer itself: special tokens, controls that only Python calls
#: white space, and rare planes whose classes depend on the Unicode version.
_SPECIAL = re.compile(r"<\|(?:startoftext|endoftext)\|>|[\x1c-\x1f\U00020000-\U0010ffff]")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of the tokenizer, by default from ``$TOKENIZER_DIR``.

    Read it where the job starts and hand it to the tasks, which may lack the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for their own byte; the other bytes follow from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class SpacedTokens:
    """Encodes texts to the ids that the tokenizer gives without adding special tokens."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        settings = json.loads(tokenizer)
        special = {token["content"] for token in settings["added_tokens"]}
        letters = _byte_letters()
        ranks = {}
        for token, rank in settings["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix("</w>")
                ranks[bytes(map(letters.__getitem__, word)) + b" " * (word != token)] = rank
        self.words = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _by_tokenizer(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        if _SPECIAL.search(text):
            return self._by_tokenizer(text)
        if _LATIN.fullmatch(text):
            for space in "\t\n\v\f\r":
                text = text.replace(space, " ")
            words = _LATIN_NOT_LETTERS.sub(r" \g<0> ", text.lower())
        elif any(unicodedata.category(letter) == "Cn" for letter in set(text)):
            # Whether a newer character is a letter depends on the Unicode version.
            return self._by_tokenizer(text)
        else:
            # A capital sigma becomes the same small letter wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            words = " ".join(_NOT_LETTERS.sub(r" \g<0> ", text).split())
        ids = self.words.encode_ordinary(words + " ")
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def worker_tokens(tokenizer: str) -> SpacedTokens:
    """One encoder per worker process, which later batches and tasks use again."""
    return SpacedTokens(tokenizer)
