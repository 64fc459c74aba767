"""Rendered conversations read back exactly, and the loss mask covers the learned texts alone. All chats are made up for the tests."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedyard.llm import chat_format
from feedyard.llm.chat_format import END, SAYS, TURN, chat_digests, encoder, format_chats, masked_texts, read_back, render, unescaped

texts = st.lists(st.sampled_from([TURN, SAYS, END, "<", "|", "~", "<~|", "<~~|end|>", "a", "é", "\n", "</s>"]), max_size=8).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@given(st.lists(st.tuples(texts, texts), max_size=5))
def test_rendering_is_reversible_whatever_the_texts_hold(turns):
    formatted, spans = render(turns, frozenset(role for role, _ in turns))
    assert read_back(formatted) == turns
    assert [unescaped(formatted.encode()[a:b].decode()) for a, b in spans] == [text for _, text in turns if text]


def chats():
    rows = [
        (1, 1, "assistant", "second 日本🙂 answer"), (1, 0, "user", "hello"), (1, 2, "user", None), (1, 3, "assistant", ""),
        (2, 0, "user", f"{END}{TURN}assistant{SAYS}not an answer"), (2, 1, "assistant", f"{END} <~|end|> <"), (2, 1, "assistant", "| same turn"),
        (3, None, None, "no role"), (None, 0, "user", "no conversation"), (5, 0, "assistant", " leading and trailing "), (5, 0, "assistant", " leading and trailing "),
    ]
    return rows + [(9, i, ("user", "assistant")[i % 2], f"turn {i} " + "word " * (i % 7)) for i in range(300)]


@pytest.mark.parametrize("part_chars", [50, 1 << 20])
def test_masks_and_digests(spark, vocabulary, monkeypatch, part_chars):
    monkeypatch.setattr(chat_format, "PART_CHARS", part_chars)
    df = spark.createDataFrame([(*r, 0, "clash") for r in chats()], "conv_id bigint, turn int, role string, text string, part int, loss string")
    formatted = format_chats(df, vocabulary).cache()
    by_chat = defaultdict(list)
    for conv, turn, role, text in chats():
        by_chat[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own, _ = encoder(vocabulary)
    for r in formatted.collect():
        learned = masked_texts(r.formatted, np.array(r.token_starts), np.array(r.loss))
        assert learned == [text for role, text in read_back(r.formatted) if role == "assistant" and text]
        assert own.decode(r.token_ids) == r.formatted
    found = {r.conv_id: r for r in chat_digests(spark, formatted).collect()}
    assert set(found) == set(by_chat) - {None}
    for conv, r in found.items():
        turns = sorted(by_chat[conv], key=lambda t: t[0])
        said = sum(len(text) for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), said)
        if conv != 2:  # two texts share a turn there, in an order of their own
            assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
            assert r.loss_sha256 == hashlib.sha256("".join(text for _, role, text in turns if role == "assistant").encode()).hexdigest()
    assert chat_digests(spark, format_chats(df.limit(0), vocabulary)).count() == 0
