import tracemalloc

import numpy as np
import pyarrow as pa

from feedyard.llm import words as words_module
from feedyard.llm.words import NOT_BLANK, own_hashes, words_of

TEXTS = ["ab cd  é x" * 50, None, "", "q" * 999, " ab cd" * 7]


def test_equal_words_have_equal_hashes_whatever_the_block(monkeypatch):
    whole = words_of(pa.array(TEXTS), NOT_BLANK, lower=False)
    spelled = [bytes(whole.data[a:b]) for a, b in zip(whole.start, whole.end)]
    assert len({*zip(spelled, whole.hashes.tolist())}) == len(set(spelled)) == len(set(whole.hashes.tolist()))
    for size in (64, 7, 1):
        monkeypatch.setattr(words_module, "BLOCK_BYTES", size)
        assert np.array_equal(words_of(pa.array(TEXTS), NOT_BLANK, lower=False).hashes, whole.hashes)


def test_words_of_different_texts_have_different_hashes():
    words = words_of(pa.array(["a b i o y - * 1 2 some words"] * 300), NOT_BLANK, lower=False)
    assert len(set(own_hashes(words.hashes, words.text).tolist())) == 300 * 11


def test_a_very_long_text_takes_few_bytes_for_each_of_its_own():
    text = pa.array(["some words " * 1_000_000])
    tracemalloc.start()
    assert len(words_of(text, NOT_BLANK, lower=False).hashes) == 2_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * 11_000_000
