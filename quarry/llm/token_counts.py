"""Token counts of texts under a byte-level pair-merge vocabulary.

Texts are never encoded. Two deterministic finite-state transducers count the
tokens instead:

* ``SPLITTER`` cuts a text into pieces (words, numbers, symbol runs, white
  space). A batch of texts is cut into equal chunks; all chunks advance
  together and yield a map from entry state to exit state, a parallel prefix
  scan composes the maps, and a second pass marks where pieces begin.
* ``MergeTransducer`` reads the bytes of a piece. Each transition carries the
  change in the number of tokens. Its states are built when first needed and
  the table is emptied when it reaches its size limit, so memory is bounded.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.textbatch import slices, span_hashes

# Character kinds as the splitter sees them, with what follows already taken in:
# SPACE_LAST and WHITE_LAST end a run of white space before other text; CUT2 and
# CUT3 are apostrophes that open a contraction of two or three characters.
LETTER, NUMBER, SYMBOL, CUT2, CUT3, SPACE_LAST, WHITE_LAST, WHITE, KINDS = range(9)
# Splitter states: between pieces, inside a run of one kind, after a space that
# joins the next piece, and with one or two characters of a contraction to go.
FREE, IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, IN_WHITE, JOINED, LEFT1, LEFT2, STATES = range(9)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece begins here" for every (state, kind); the kinds
    from ``KINDS`` on are those of a text's first character."""
    goes = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SYMBOL: IN_SYMBOLS, CUT2: LEFT1, CUT3: LEFT2,
            SPACE_LAST: JOINED, WHITE_LAST: FREE, WHITE: IN_WHITE}
    joins = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SYMBOL: IN_SYMBOLS, CUT2: IN_SYMBOLS, CUT3: IN_SYMBOLS}
    state = np.zeros((STATES, 2 * KINDS), np.uint8)
    begins = np.ones((STATES, 2 * KINDS), bool)
    for kind, alone in goes.items():
        state[:, kind] = state[:, kind + KINDS] = alone
        for before in (IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, JOINED):
            if kind in joins and before in (JOINED, joins[kind]):
                state[before, kind], begins[before, kind] = joins[kind], False
        for before, then in ((LEFT1, FREE), (LEFT2, LEFT1)):
            state[before, kind], begins[before, kind] = then, False
    begins[IN_WHITE, WHITE] = False
    return state, begins


SPLITTER = _splitter()
CHUNK = 1024


@lru_cache(1)
def _kinds_of_characters() -> np.ndarray:
    """LETTER, NUMBER, SYMBOL or WHITE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": WHITE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], SYMBOL) for c in range(0x110000)], np.uint8)
    table[[9, 10, 11, 12, 13, 0x85]] = WHITE
    return table


def piece_starts(text: str, first: np.ndarray) -> np.ndarray:
    """Character positions at which a piece of ``text`` begins; ``first`` holds
    the positions at which the texts joined in ``text`` begin."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(chars)
    if not n:
        return np.zeros(0, np.int64)
    opens = np.zeros(n + 3, bool)
    opens[first] = opens[n:] = True
    kind = _kinds_of_characters()[chars]
    ahead = np.append(chars, [0, 0, 0])
    quote = np.flatnonzero((chars == 39) & ~opens[1:n + 1])
    one, two = ahead[quote + 1], np.where(opens[quote + 2], 0, ahead[quote + 2])
    kind[quote[np.isin(one, [ord(c) for c in "stmd"])]] = CUT2
    pairs = one.astype(np.int64) * 0x110000 + two
    kind[quote[np.isin(pairs, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])]] = CUT3
    last = (kind == WHITE) & ~opens[1:n + 1] & (np.append(kind[1:], WHITE) != WHITE)
    kind[last] = np.where(chars[last] == 32, SPACE_LAST, WHITE_LAST)
    kind[opens[:n]] += KINDS

    after, begins = SPLITTER
    rows = -(-n // CHUNK)
    steps = np.ascontiguousarray(np.pad(kind, (0, rows * CHUNK - n)).reshape(rows, CHUNK).T)
    flat, flat_begins, width = after.ravel(), begins.ravel(), 2 * KINDS
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (rows, 1))
    for step in steps:
        maps = flat[maps.astype(np.int16) * width + step[:, None]]
    reach = 1
    while reach < rows:  # maps[i] becomes the map of all chunks up to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), 1)
        reach *= 2
    state = np.append(np.uint8(FREE), maps[:-1, FREE])
    out = np.empty((CHUNK, rows), bool)
    for i, step in enumerate(steps):
        at = state.astype(np.int16) * width + step
        out[i], state = flat_begins[at], flat[at]
    return np.flatnonzero(out.T.ravel()[:n])


class MergeTransducer:
    """Counts the tokens of byte strings under a pair-merge vocabulary.

    A prefix of the input has one encoding, and a token can follow another
    only if merging the two strings together gives back just those two tokens.
    A state therefore holds, for every place where a token may still be under
    way, the vocabulary prefix read since, the token before it, and its count
    relative to the whole prefix.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, max_states: int = 60_000):
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.tokens = {i: bytes(byte[c] for c in t) for t, i in vocabulary.items() if all(c in byte for c in t)}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.merged = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.single = {t[0]: i for i, t in self.tokens.items() if len(t) == 1}
        self.child: dict[int, int] = {}
        self.ends, self.open = {}, {0}
        for i, token in self.tokens.items():
            node = 0
            for b in token:
                self.open.add(node)
                node = self.child.setdefault(node << 8 | b, len(self.child) + 1)
            if self.encode(token) == [i]:
                self.ends[node] = i
        self.fits = lru_cache(1 << 18)(lambda a, b: self.encode(self.tokens[a] + self.tokens[b]) == [a, b])
        self.max_states = max_states
        self.clear()

    def encode(self, text: bytes) -> list[int]:
        """The tokens of a short string, by merging the best pair until none is left."""
        parts = [self.single[b] for b in text]
        while len(parts) > 1:
            found = [(self.merged[p][0], k) for k, p in enumerate(zip(parts, parts[1:])) if p in self.merged]
            if not found:
                break
            k = min(found)[1]
            parts[k:k + 2] = [self.merged[parts[k], parts[k + 1]][1]]
        return parts

    def clear(self) -> None:
        self.items = [((0, -1, 0),)]
        self.number = {self.items[0]: 0}
        self.next = np.full((1024, 256), -1, np.int32)
        self.change = np.zeros((1024, 256), np.int8)

    def compile(self, state: int, byte: int) -> None:
        """Add the transition that reads ``byte`` in ``state``."""
        moved, token, count = [], -1, 0
        for node, last, n in self.items[state]:
            node = self.child.get(node << 8 | byte, -1)
            if token < 0 and node in self.ends and (last < 0 or self.fits(last, self.ends[node])):
                token, count = self.ends[node], n + 1
            if node in self.open:
                moved.append((node, last, n))
        reached = (*[(node, last, n - count) for node, last, n in moved], (0, token, 0))
        if reached not in self.number:
            self.number[reached] = len(self.items)
            self.items.append(reached)
            if len(self.items) > len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.change = np.concatenate([self.change, np.zeros_like(self.change)])
        self.next[state, byte], self.change[state, byte] = self.number[reached], count

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each span of ``data``; all spans advance one byte at a time together."""
        if len(self.items) > self.max_states:
            self.clear()
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        state, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for i in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -i, side="left"))
            at, byte = state[:n], data[starts[:n] + i]
            missing = np.flatnonzero(self.next[at, byte] < 0)
            for key in np.unique(at[missing] << 8 | byte[missing]).tolist():
                self.compile(key >> 8, key & 255)
            total[:n] += self.change[at, byte]
            state[:n] = self.next[at, byte]
        out = np.empty_like(total)
        out[order] = total
        return out


class TokenCounter:
    """Token counts for batches of texts under one vocabulary file's content."""

    def __init__(self, content: str, max_pieces: int = 3_000_000):
        file = json.loads(content)
        self.special = [t["content"] for t in file.get("added_tokens", [])]
        self.merges = MergeTransducer(file["model"]["vocab"], file["model"]["merges"])
        self.max_pieces = max_pieces
        self.known, self.known_counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def piece_counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each piece. Every distinct piece goes through the transducer
        once; its count is kept for later batches, up to ``max_pieces``."""
        keys, one, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.max_pieces:
            self.known, self.known_counts = self.known[:0], self.known_counts[:0]
        at = np.searchsorted(self.known, keys)
        new = np.append(self.known, 0)[at] != keys
        new[at == len(self.known)] = True
        counts = self.merges.counts(data, starts[one[new]], ends[one[new]])
        self.known = np.insert(self.known, at[new], keys[new])
        self.known_counts = np.insert(self.known_counts, at[new], counts)
        return self.known_counts[np.searchsorted(self.known, keys)][which]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text; a special token's string inside a text is one token."""
        raw = data.tobytes()
        if any(s.encode() in raw for s in self.special):
            return self._around_special(raw, offsets)
        text = raw.decode("utf-8")
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        full = np.unique(offsets[:-1][np.diff(offsets) > 0])
        starts = lead[piece_starts(text, np.searchsorted(lead, full))]
        if not len(starts):
            return np.zeros(len(offsets) - 1, np.int64)
        ends = np.append(starts[1:], len(data))
        sums = np.append(0, np.cumsum(self.piece_counts(data, starts, ends), dtype=np.int64))
        return np.diff(sums[np.searchsorted(starts, offsets)])

    def _around_special(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        parts, owner, extra = [], [], np.zeros(len(offsets) - 1, np.int64)
        for i in range(len(extra)):
            pieces = [raw[offsets[i]:offsets[i + 1]]]
            for s in self.special:
                pieces = [x for p in pieces for x in p.split(s.encode())]
            extra[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        inner = self.counts(np.frombuffer(b"".join(parts), np.uint8), np.append(0, np.cumsum([len(p) for p in parts])))
        np.add.at(extra, owner, inner)
        return extra


@lru_cache(2)
def _counter(content: str) -> TokenCounter:
    return TokenCounter(content)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``tokenizer_file`` is the JSON of a byte-level pair-merge tokenizer with the
    usual split into words, numbers and symbols; the driver reads it once and
    ships it to the tasks. Counts hold no begin or end tokens, and nothing is
    cut or padded. Null and empty texts have 0 bytes and 0 tokens; repeated
    rows are counted each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content.value)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(counter.counts(data, offsets))],
                    ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
