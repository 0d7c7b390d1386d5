"""Byte-level BPE tokens of whole texts, encoding each distinct word once per worker.

The tokenizer's split pattern always starts a new token at a space before a visible
character. A text is therefore the words between such spaces, and its ids are theirs in a
row. Most words of a corpus repeat, so looking them up is several times faster than encoding
the texts, with equal ids.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import tiktoken

#: How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words a worker remembers before it starts afresh; about 200 bytes each.
REMEMBERED = 600_000
#: The special token of these vocabularies; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"

_WORD_START = re.compile(r" (?=\S)")


def read_vocabulary(path: str | None = None) -> str:
    """The rank file of a byte-level BPE vocabulary, by default in ``$TOKENIZER_DIR``.

    Read it where the job starts and hand it to the tasks, which may lack the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        return file.read()


class WordTokens:
    """Encodes texts to little-endian 32-bit ids; ``END_OF_TEXT`` in a text is one token."""

    def __init__(self, vocabulary: str):
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.byte_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.byte_length[list(ranks.values())] = [len(token) for token in ranks]
        self.starts_word = np.zeros(len(self.byte_length), bool)
        self.end_of_text = np.array([len(self.byte_length)], "<u4").tobytes()
        self.byte_length = np.append(self.byte_length, len(END_OF_TEXT))
        self.starts_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words, all those without an inner space in one call."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        plain = [word for word in words if " " not in word]
        ids = np.array(self.encoding.encode_ordinary("".join([" " + w for w in plain])), "<u4")
        cuts = (np.flatnonzero(self.starts_word[ids]) * 4).tolist() + [ids.nbytes]
        data = ids.tobytes()
        self.known.update(zip(plain, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
        self.known.update({w: self.encode(" " + w) for w in words if " " in w})

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the parts between special tokens are encoded by themselves."""
        parts = [text.split(END_OF_TEXT) for text in texts]
        ids = iter(self._encode_plain(list(chain.from_iterable(parts))))
        return [self.end_of_text.join(islice(ids, len(part))) for part in parts]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        split = [_WORD_START.split(text) for text in texts]
        heads = [self.encode(words.pop(0)) for words in split]
        used = set().union(*split)
        new = used.difference(self.known)
        if new:
            self._learn(new if len(self.known) <= REMEMBERED else used)
        find = self.known.__getitem__
        return [head + b"".join(map(find, words)) for head, words in zip(heads, split)]


@lru_cache(maxsize=1)
def worker_tokens(vocabulary: str) -> WordTokens:
    """One encoder per worker process, which later batches and tasks use again."""
    return WordTokens(vocabulary)
