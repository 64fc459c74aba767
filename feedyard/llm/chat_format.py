"""Conversations rendered for training, with the tokens that count towards the loss.

A turn is rendered as ``<|turn|>role<|says|>text<|end|>``. Within roles and
texts every ``<|`` gets a tilde in between, and ``<~|`` one more, so no text can
end its turn or begin another, and reading back takes the same tilde out.

Conversations are rendered and encoded whole, with the byte at which each token
starts. The spans of the texts to learn from are sorted like the tokens,
so binary search finds the tokens of each span.

Turns are dealt out by ranges of (conversation, turn): a conversation of any
length is rendered in parts, in parallel. The template's marks are tokens of
their own, so encoding the parts gives what encoding the whole gives.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.components import kept

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: How the public vocabulary cuts a text before it merges bytes: English clitics, letters, digits, other signs, blanks.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of one conversation that are rendered and encoded at once.
PART_CHARS = 1 << 20

FORMATTED = ("conv_id bigint, part bigint, whole boolean, formatted string, token_ids array<int>, "
             "token_starts array<int>, loss array<boolean>")


def escaped(text: str) -> str:
    return re.sub(r"<(~*)\|", r"<~\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: frozenset[str]) -> tuple[str, list[tuple[int, int]]]:
    """The turns (role, text) as one string, and the bytes of it that hold the texts of the learned roles."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{SAYS}", escaped(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role in learned and body:
            spans.append((start, at))
        pieces += [head, body, END]
        at += len(END)
    return "".join(pieces), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a rendered string."""
    turns = [x.removeprefix(TURN).split(SAYS, 1) for x in formatted.split(END)[:-1]]
    return [(unescaped(role), unescaped(text)) for role, text in turns]


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The worker's encoding, with the template's marks as tokens after its own, and the bytes that each token has."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    marks = {mark: max(ranks.values()) + 1 + k for k, mark in enumerate((TURN, SAYS, END))}
    sizes = np.zeros(max(marks.values()) + 1, np.int32)
    for token, rank in [*ranks.items(), *marks.items()]:
        sizes[rank] = len(token)
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=marks), sizes


def encoded(text: str, spans: list[tuple[int, int]], ranks_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, the byte at which each token starts, and whether it lies in one of the sorted spans; no token crosses a span's edge."""
    encoding, sizes = encoder(ranks_file)
    ids = encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)
    starts = np.cumsum(sizes[ids], dtype=np.int32) - sizes[ids]
    depth = np.zeros(len(ids) + 1, np.int8)
    for side, edge in zip((1, -1), np.array(spans, np.int32).reshape(-1, 2).T):
        np.add.at(depth, np.searchsorted(starts, edge), side)
    return ids, starts, np.cumsum(depth[:-1]) > 0


def masked_texts(formatted: str, starts: np.ndarray, loss: np.ndarray) -> list[str]:
    """What stands under the mask, a text for each stretch of masked tokens, as it was before rendering."""
    data = formatted.encode()
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]])))
    at = np.append(starts, len(data))[edges].reshape(-1, 2)
    return [unescaped(data[a:b].decode()) for a, b in at.tolist()]


def format_chats(conversations: DataFrame, ranks_file: str, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Rendered conversations with token ids, the byte at which each token starts, and the loss mask.

    ``ranks_file`` is a byte-level BPE vocabulary: a line for each token, its
    bytes in base 64 and its rank.
    ``conversations`` has conv_id, turn, role and text. Turns stand by turn,
    null ones first; equal ones by role and text, repeated rows each time. A
    null role or text counts as empty. Rows with a null conv_id are left out,
    other columns ignored. Texts of the ``learned`` roles are under the mask.

    A conversation has one row, ``whole`` being true, or several if it is long
    or may go on where the work was divided: then ``whole`` is false, and the
    strings joined in the order of ``part`` are the conversation. Token
    positions count from the start of their row's string.
    """
    order = ["conv_id", "turn", "role", "text"]
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *text)
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.xxhash64("text")).sortWithinPartitions(*order[:3], F.xxhash64("text"), "text")
    roles = frozenset(learned)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, bool, bool, list]]:
        """Runs of turns: conversation, whether it begins and ends with them, and the turns."""
        conv, turns, size, begins = None, [], 0, False
        for batch in batches:
            for row in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                if turns and (row[0] != conv or size > PART_CHARS):
                    yield conv, begins, row[0] != conv, turns
                    begins, turns, size = row[0] != conv, [], 0
                conv = row[0]
                turns.append(row[1:])
                size += len(row[2])
        if turns:
            yield conv, begins, False, turns  # it may go on in the next partition, as the first may have begun in the one before

    def encode(place: int, found: list) -> pd.DataFrame:
        columns = []
        for k, (conv, begins, ends, turns) in enumerate(found):
            text, spans = render(turns, roles)
            columns.append((conv, place + k, begins and ends, text, *encoded(text, spans, ranks_file)))
        return pd.DataFrame(columns, columns=[c.split()[0] for c in FORMATTED.split(", ")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        place, waiting, size = TaskContext.get().partitionId() << 40, [], 0
        for part in parts(batches):
            waiting.append(part)
            size += sum(len(text) for _, text in part[-1])
            if size > PART_CHARS:
                yield encode(place, waiting)
                place, waiting, size = place + len(waiting), [], 0
        if waiting:
            yield encode(place, waiting)

    return rows.mapInPandas(run, FORMATTED)


def chat_digests(spark: SparkSession, formatted: DataFrame) -> DataFrame:
    """What the rendered conversations hold, read back from their strings and masks.

    Per conversation: n_turns, turns_sha256 over every turn's role and text, a
    line feed after each; loss_chars and loss_sha256 over the texts under the
    mask; formatted_chars. Only the parts of divided conversations are brought
    together, and their texts pass through the checksum one by one.
    """
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    texts = "part bigint, whole boolean, turns string, learned string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for r in batch.itertuples():
                turns = read_back(r.formatted)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                learned = "".join(masked_texts(r.formatted, r.token_starts, r.loss))
                own = [None, None] if not r.whole else [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
                rest = (None, None) if r.whole else (said, learned)
                found.append((r.conv_id, len(turns), own[0], len(learned), own[1], len(r.formatted), r.part, r.whole, *rest))
            yield pd.DataFrame(found, columns=[c.split()[0] for c in f"{schema}, {texts}".split(", ")])

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, sums, digests = None, np.zeros(3, np.int64), []
        columns = [c.split()[0] for c in schema.split(", ")]

        def row() -> pd.DataFrame:
            return pd.DataFrame([(conv, sums[0], digests[0].hexdigest(), sums[1], digests[1].hexdigest(), sums[2])], columns=columns)

        for batch in batches:
            for r in batch.itertuples():
                if r.conv_id != conv:
                    if digests:
                        yield row()
                    conv, sums, digests = r.conv_id, np.zeros(3, np.int64), [hashlib.sha256(), hashlib.sha256()]
                sums += (r.n_turns, r.loss_chars, r.formatted_chars)
                for digest, text in zip(digests, (r.turns, r.learned)):
                    digest.update(text.encode())
        if digests:
            yield row()

    found = kept(spark, formatted.select("conv_id", "part", "whole", "formatted", "token_starts", "loss").mapInPandas(read, f"{schema}, {texts}"), "chats")
    divided = found.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    names = [c.split()[0] for c in schema.split(", ")]
    return found.where("whole").select(*names).unionByName(divided.mapInPandas(join, schema))
