"""Byte-pair pieces with seeded merge-dropout: varied segmentations of the same words that decode without loss.

Pieces are merged by an agenda: of all neighbouring pieces that form a known
piece, the best-ranked pair merges first, the leftmost of equals. Texts are cut
into chunks before spaces and around line breaks, which no piece spans.

Every occurrence of a chunk draws anew which merges are skipped: a hash of the
seed, the doc_id, the chunk's place in the text and the number of the merge
decides, so a seed always gives the same result, on any executor. What a chunk
becomes when certain merges are skipped depends on no draw, so that is kept and
used again by all occurrences that skip the same ones.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.words import gather, list_column, mix, slices, words_of

_MASK = (1 << 64) - 1
_NEVER = 1 << 60
#: Bytes of text encoded at once: segmenting takes some hundred bytes for each.
SLICE_BYTES = 1 << 19
#: Segmented chunks that a worker process keeps from one slice to the next.
CHUNKS_KEPT = 1 << 18
#: Characters of the longest chunk that is kept. It tries at most three merges per pair of neighbours, so 64 bits tell which are skipped.
LONGEST_KEPT = 22
#: Up to this length the agenda is a plain list, which is faster than a heap for a word.
SHORT = 100
EVERY_BYTE = np.ones(256, bool)
#: Whether each of these chunks skips the merge of this number.
Skips = Callable[[np.ndarray, int], np.ndarray]


def read_pieces(model_file: str) -> list[tuple[bytes, int]]:
    """Bytes and rank of each piece of a SentencePiece BPE model; the rank of a byte piece is -1, of a control piece -2."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    order = sorted(range(size), key=lambda i: (-model.get_score(i), i))
    rank = {i: n for n, i in enumerate(order)}
    found = []
    for i in range(size):
        if model.is_control(i) or model.is_unknown(i):
            found.append((b"", -2))
        elif model.is_byte(i):
            found.append((bytes([int(model.id_to_piece(i)[3:5], 16)]), -1))
        else:
            found.append((model.id_to_piece(i).replace("▁", " ").encode(), rank[i]))
    return found


class Segmenter:
    """Encodes and decodes with one vocabulary, seed and dropout rate."""

    def __init__(self, pieces: list[tuple[bytes, int]], dropout: float, seed: int) -> None:
        self.ids = {p.decode(): i for i, (p, r) in enumerate(pieces) if r >= 0}
        if any("\n" in p or re.search("[^ ] ", p) for p in self.ids):
            raise ValueError("the vocabulary has pieces that go on after a word or a line")
        self.rank = np.array([r for _, r in pieces])
        self.of_rank = np.zeros(len(pieces), np.int64)
        self.of_rank[self.rank[self.rank >= 0]] = np.flatnonzero(self.rank >= 0)
        self.of_byte = np.zeros(256, np.int64)
        self.of_byte[[p[0] for p, r in pieces if r == -1]] = np.flatnonzero(self.rank == -1)
        self.of_char = np.full(0x110000, -1)
        self.of_char[[ord(p) for p in self.ids if len(p) == 1]] = [i for p, i in self.ids.items() if len(p) == 1]
        pairs = {(self.ids[p[:k]] << 32) + self.ids[p[k:]]: self.rank[i]
                 for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids}
        self.pairs = np.array([*sorted(pairs), _MASK >> 1])
        self.pair_rank = np.array([*(pairs[k] for k in sorted(pairs)), _NEVER])
        self.skip_below = np.uint64(dropout * (1 << 32))
        self.seed = seed
        self.bytes = np.frombuffer(b"".join(p for p, _ in pieces), np.uint8)
        self.lengths = np.array([len(p) for p, _ in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.forget()

    def forget(self) -> None:
        """Drop the chunks segmented so far."""
        self.known: dict[int, int] = {}
        self.pool, self.sizes, self.tries = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each two pieces form, or _NEVER; characters without a piece are negative."""
        pair = np.where((left < 0) | (right < 0), -1, (left << 32) + right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_rank[at], _NEVER)

    def _skips(self, draws: np.ndarray, number: np.ndarray | int) -> np.ndarray:
        """Whether chunks with these draws skip the merge of this number."""
        return mix(draws + np.asarray(number).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) < self.skip_below

    def _first_skips(self, draws: np.ndarray, since: np.ndarray, tries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chunks that skip a merge from number ``since`` on, of as many as they try, and the first that each skips."""
        size = tries - since
        chunk = np.repeat(np.arange(len(size)), size)
        number = np.arange(len(chunk)) - np.repeat(np.cumsum(size) - size - since, size)
        at = np.flatnonzero(self._skips(draws[chunk], number))
        at = at[np.diff(chunk[at], prepend=-1) > 0]
        return chunk[at], number[at]

    def segment(self, text: str, sizes: np.ndarray, skips: Skips) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of chunks that stand one after another in ``text``, how many each has, and how many merges it tried."""
        edges = np.concatenate([[0], np.cumsum(sizes)])
        long = np.flatnonzero(sizes > SHORT)
        brief = "".join(text[edges[a] : edges[b]] for a, b in zip([0, *(long + 1)], [*long, len(sizes)]))
        *part, tries = self._merge_together(brief, np.where(sizes > SHORT, 0, sizes), skips)
        parts = [part]
        for i in long:
            symbol, tries[i] = self._merge_alone(text[edges[i] : edges[i + 1]], i, skips)
            parts.append((np.full(len(symbol), i), np.arange(len(symbol)), symbol))
        chunk, place, symbol = map(np.concatenate, zip(*parts))
        order = np.argsort((chunk << 32) + place)
        chunk, symbol = chunk[order], symbol[order]
        # Characters without a piece become bytes.
        rest = symbol < 0
        code = -symbol - 1
        width = np.where(rest, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        ids = np.repeat(symbol, width)
        ids[np.repeat(rest, width)] = self.of_byte[np.frombuffer("".join(map(chr, code[rest])).encode(), np.uint8)]
        return ids.astype(np.int32), np.bincount(chunk, width, len(sizes)).astype(np.int64), tries

    def _symbols(self, text: str) -> np.ndarray:
        """A piece for each character, or its negative code point less one."""
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        return np.where(self.of_char[code] >= 0, self.of_char[code], -code - 1)

    def _merge_together(self, text: str, sizes: np.ndarray, skips: Skips) -> tuple[np.ndarray, ...]:
        """Work off the agendas of many short chunks, one merge of each at a time: chunk, place and piece, and the merges each chunk tried."""
        symbol, chunk = self._symbols(text), np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(symbol)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rank = np.full(len(symbol), _NEVER)
        inner = np.flatnonzero(chunk[1:] == chunk[:-1])
        rank[inner] = self._ranks(symbol[inner], symbol[inner + 1])
        done = [(chunk[:0], place[:0], symbol[:0])]
        tries = np.zeros(len(sizes), np.int64)
        for number in count():
            if not len(symbol):
                break
            heads = np.flatnonzero(np.concatenate([[True], chunk[1:] != chunk[:-1]]))
            best = np.minimum.reduceat(np.where(rank == _NEVER, _NEVER, (rank << 32) + np.arange(len(rank))), heads)
            over = np.repeat(best == _NEVER, np.diff(np.append(heads, len(chunk))))
            at = best[best != _NEVER] & 0xFFFFFFFF
            tries[chunk[at]] += 1
            skipped = skips(chunk[at], number)
            rank[at[skipped]] = _NEVER
            at = at[~skipped]
            symbol[at] = self.of_rank[rank[at]]
            gone = np.zeros(len(symbol), bool)
            gone[at + 1] = True
            if over.any():
                done.append((chunk[over], place[over], symbol[over]))
            stays = ~(gone | over)
            moved = np.cumsum(stays) - 1
            at = moved[at]
            symbol, chunk, place, rank = symbol[stays], chunk[stays], place[stays], rank[stays]
            for left in (at - 1, at):
                near = left[(left >= 0) & (left + 1 < len(symbol))]
                same = chunk[near] == chunk[near + 1]
                rank[near] = np.where(same, self._ranks(symbol[near], symbol[near + 1]), _NEVER)
            if len(rank):
                rank[-1] = _NEVER
        return *map(np.concatenate, zip(*done)), tries

    def _merge_alone(self, text: str, chunk: int, skips: Skips) -> tuple[np.ndarray, int]:
        """Work off the agenda of one long chunk, as a heap: its pieces, and the merges it tried."""
        symbols = self._symbols(text).tolist()
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            rights = [after[i] for i in lefts]
            ranks = self._ranks(np.array([symbols[i] for i in lefts], np.int64), np.array([symbols[i] for i in rights], np.int64))
            for left, right, rank in zip(lefts, rights, ranks.tolist()):
                if rank != _NEVER:
                    heapq.heappush(agenda, (rank, left, right, symbols[left], symbols[right]))

        offer(list(range(n - 1)))
        gone, tries, chunk = None, 0, np.array([chunk])
        while agenda:
            rank, left, right, a, b = heapq.heappop(agenda)
            # One of the two may have merged with another piece since.
            if symbols[left] != a or after[left] != right or symbols[right] != b:
                continue
            tries += 1
            if skips(chunk, tries - 1)[0]:
                continue
            symbols[left], symbols[right] = int(self.of_rank[rank]), gone
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer([i for i in (before[left], left) if i >= 0 and after[i] < n])
        return np.array([s for s in symbols if s is not gone]), tries

    def encode(self, texts: pa.Array, keys: np.ndarray, salt: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after another, and where each text's begin. A leading space is added.

        A text's key and the seed decide what its chunks draw. Chunks are told
        apart by 64-bit hashes under the salt.
        """
        empty = pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0)
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        texts = pc.if_else(empty, nothing, pc.binary_join_element_wise(space, pc.fill_null(texts, nothing), nothing))
        found = words_of(texts, EVERY_BYTE, lower=False)
        data, edges = found.data, found.text_start
        last = np.concatenate([[10], data[:-1]])
        cut = ((data == 32) & (last != 32)) | (data == 10) | (last == 10)
        cut[edges[:-1][np.diff(edges) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))[: len(start)]
        first = np.searchsorted(start, edges)
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        length = letters[end] - letters[start]
        place_in_text = (start - np.repeat(edges[:-1], np.diff(first))).astype(np.uint64)
        draws = mix(np.repeat(mix(keys.astype(np.uint64), self.seed & _MASK), np.diff(first)) + place_in_text)
        hashes = mix(found.spans(start, end), salt)

        def segment(chunks: np.ndarray, skips: Skips) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            text = gather(data, start, end - start, chunks)[0].tobytes().decode()
            return self.segment(text, length[chunks], skips)

        if len(self.known) > CHUNKS_KEPT:
            self.forget()
        place = np.empty(len(start), np.int64)
        # All chunks begin without a skipped merge; those that draw one go on to what they become with it, until no further one is drawn.
        chunks = np.flatnonzero(length <= LONGEST_KEPT)
        skipped, since = np.zeros(len(chunks), np.uint64), np.zeros(len(chunks), np.int64)
        while len(chunks):
            cases, one, case = np.unique(hashes[chunks] + mix(skipped, salt), return_index=True, return_inverse=True)
            at = np.array([self.known.get(k, -1) for k in cases.tolist()], np.int64)
            new = np.flatnonzero(at < 0)
            if len(new):
                bits = skipped[one[new]]
                made = segment(chunks[one[new]], lambda chunk, number: (bits[chunk] >> np.uint64(number)) & np.uint64(1) > 0)
                at[new] = np.arange(len(self.sizes), len(self.sizes) + len(new))
                self.known.update(zip(cases[new].tolist(), at[new].tolist()))
                self.pool, self.sizes, self.tries = (np.concatenate(x) for x in zip((self.pool, self.sizes, self.tries), made))
            place[chunks] = at[case]
            again, number = self._first_skips(draws[chunks], since, self.tries[at][case])
            chunks, skipped, since = chunks[again], skipped[again] | np.uint64(1) << number.astype(np.uint64), number + 1
        long = np.flatnonzero(length > LONGEST_KEPT)
        ids, sizes, _ = segment(long, lambda chunk, number: self._skips(draws[long[chunk]], number))
        place[long] = np.arange(len(self.sizes), len(self.sizes) + len(long))
        pool, sizes = np.concatenate([self.pool, ids]), np.concatenate([self.sizes, sizes])
        ids, at = gather(pool, np.cumsum(sizes) - sizes, sizes, place)
        return ids, at[first]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts that were encoded."""
        data, at = gather(self.bytes, self.starts, self.lengths, ids)
        edges = at[first]
        full = edges[:-1][np.diff(edges) > 0]
        keep = np.ones(len(data), bool)
        keep[full] = False  # the space that encoding added
        offsets = edges - np.searchsorted(full, edges)
        return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep]))


_made: dict[tuple, Segmenter] = {}


def segmenter(pieces: list[tuple[bytes, int]], dropout: float, seed: int) -> Segmenter:
    """The worker's segmenter, made once and kept with its chunks for later tasks."""
    key = (tuple(pieces), dropout, seed)
    if key not in _made:
        _made.clear()
        _made[key] = Segmenter(pieces, dropout, seed)
    return _made[key]


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Piece ids of every whole text and the text decoded from them.

    Returns doc_id, n_pieces, piece_ids and decoded, which equals the text
    character by character. Every occurrence of a word is segmented by its own
    draw, which follows from the seed, the doc_id and its place in the text;
    with a dropout of 0 all come out as the model's own. A null text gives
    nulls, an empty one no pieces. Rows are encoded one by one; other columns
    are ignored.
    """
    pieces = read_pieces(model_file)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = segmenter(pieces, dropout, seed)
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                texts = part.column("text").cast(pa.large_string())
                missing = texts.is_null()
                for salt in count(1):  # until no two chunks share a hash, so that nothing is ever lost
                    ids, first = tool.encode(texts, part.column("key").to_numpy(), salt)
                    decoded = tool.decode(ids, first)
                    if decoded.equals(pc.fill_null(texts, "")):
                        break
                lists = list_column(pa.array(ids), first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pc.if_else(missing, None, x) for x in (pa.array(np.diff(first)), lists, decoded.cast(pa.string())))],
                    ["doc_id", "n_pieces", "piece_ids", "decoded"])

    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(doc_id, F.col("text").cast("string"), F.xxhash64(doc_id).alias("key")).mapInArrow(
        rows, "doc_id bigint, n_pieces bigint, piece_ids array<int>, decoded string")
