"""Power-of-two packing against the tokenizer itself."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm.binary_packing import END_OF_DOCUMENT, binary_lengths, pack_by_length
from modelyard.llm.spaced_tokens import SpacedTokens, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def tokens():
    return SpacedTokens(read_tokenizer())


@given(st.text(alphabet="aBéÉΣİ '.12½…’st\n\t\x85\xa0　́\x1c漢", max_size=40) | st.text(max_size=30))
@settings(max_examples=3_000, deadline=None)
def test_ids_equal_the_tokenizer(tokenizer, tokens, text):
    for whole in (text, f"{text}<|endoftext|>{text} <|startoftext|>"):
        ids = np.frombuffer(tokens.encode(whole), "<u4").tolist()
        assert ids == tokenizer.encode(whole, add_special_tokens=False).ids


def test_characters_of_later_unicode_versions(tokenizer, tokens):
    for letter in "\U00012550\u0558\u088f\ua7cb\U0001e6c0":
        ids = np.frombuffer(tokens.encode(f":{letter}a"), "<u4").tolist()
        assert ids == tokenizer.encode(f":{letter}a", add_special_tokens=False).ids


@given(st.integers(0, 100_000), st.integers(0, 12))
def test_lengths_are_falling_powers_of_two(total, bits):
    lengths = binary_lengths(total, 1 << bits)
    assert sum(lengths) == total
    assert all(n & (n - 1) == 0 and n <= 1 << bits for n in lengths)
    below = [n for n in lengths if n < 1 << bits]
    assert lengths == sorted(lengths, reverse=True) and len(below) == len(set(below))


def test_pieces_rebuild_every_document(docs, odd_docs, empty_docs, tokenizer):
    for table in (docs, odd_docs.withColumnRenamed("source", "ids").withColumnRenamed("lang", "length")):
        rows = pack_by_length(table).collect()
        assert len({r.sequence_id for r in rows}) == len(rows) and all(r.offset == 0 for r in rows)
        in_order = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
        assert in_order == sorted(in_order)
        pieces = defaultdict(list)
        for r in rows:
            assert len(r.ids) == 4 * r.length and r.length in {1 << b for b in range(12)}
            pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        want = defaultdict(list)
        for r in table.collect():
            want[r.doc_id].append(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [END_OF_DOCUMENT])
        assert pieces.keys() == want.keys()
        for doc_id, found in pieces.items():
            whole = Counter()
            for ids in want[doc_id]:
                start = 0
                for n in binary_lengths(len(ids)):
                    whole[start, tuple(ids[start : start + n]), len(ids)] += 1
                    start += n
            assert Counter((s, tuple(i), t) for s, i, t in found) == whole
    assert pack_by_length(empty_docs).count() == 0
