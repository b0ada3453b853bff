"""Byte-level BPE encoding and decoding with a lazily built transducer.

The merges are compiled into a finite-state transducer.  Its rule is that a sequence of
tokens is the encoding of its bytes exactly if every two neighbours are the encoding of
theirs.  Reading a byte moves on every token that may be open; of those that end there, one
follows what stands before it.  Tokens are emitted once no open one reaches back over them,
so the lookahead is bounded by the longest token.  Deterministic states, their moves and the
pairs of neighbours are made when a text first needs them, and forgotten when there are too many.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split that the vocabulary was made with: contractions, then runs of letters, digits or
# other characters with a leading space, then white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# What one Python process remembers at most: encodings of pieces, moves, and pairs of neighbours.
PIECES, MOVES, PAIRS = 150_000, 100_000, 400_000
ROWS = 256  # encoded at once


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return lines.read()


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Transducer:
    """Encodes pieces of bytes; ``ranks`` maps a token's bytes to its id and merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.lengths = {i: len(t) for t, i in ranks.items()}
        self.none = max(self.tokens) + 1  # the token before the first, and a rank above all
        self.trie: list[dict[int, int]] = [{}]
        self.ends: list[int | None] = [None]
        for token, i in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.trie[node]:
                    self.trie[node][byte] = len(self.trie)
                    self.trie.append({})
                    self.ends.append(None)
                node = self.trie[node][byte]
            self.ends[node] = i
        # A state is the set of trie nodes where a token that began earlier may go on.
        self.states: list[tuple[tuple[int, int], ...]] = [()]
        self.numbers = {(): 0}
        self.moves: dict[int, tuple[int, tuple[tuple[int, int], ...]]] = {}
        self.pairs: dict[int, bool] = {}
        self.edges: dict[int, tuple[list, list] | None] = {}

    def _move(self, state: int, byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """The next state, and length and id of every token that may end with ``byte``."""
        still_open, ended = [], []
        for node, length in (*self.states[state], (0, 0)):
            child = self.trie[node].get(byte)
            if child is None:
                continue
            if self.trie[child]:
                still_open.append((child, length + 1))
            if self.ends[child] is not None:
                ended.append((length + 1, self.ends[child]))
        after = tuple(still_open)
        full = len(self.moves) >= MOVES
        if full:  # numbers begin anew, so the state that this move began from has none
            self.moves.clear()
            self.numbers.clear()
            self.numbers[()] = 0
            del self.states[1:]
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        move = self.numbers[after], tuple(ended)
        if not full:
            self.moves[state << 8 | byte] = move
        return move

    def _sides(self, token: int) -> tuple[list, list] | None:
        """What stands at the token's left and right edge while it is merged, each part with the
        rank of the merge that takes it; None if merging its bytes doesn't give the token."""
        if token not in self.edges:
            whole = self.tokens[token]
            parts = [bytes((b,)) for b in whole]
            left, right = [], []
            while len(parts) > 1:
                joined = [self.ranks.get(a + b, self.none) for a, b in zip(parts, parts[1:], strict=False)]
                rank = min(joined)
                at = joined.index(rank)
                if rank == self.none:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            done = (whole, self.none)
            self.edges[token] = ([*left, done], [*right, done]) if len(parts) == 1 else None
        return self.edges[token]

    def _follows(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both leaves just these two tokens: no part at the edge
        of one merges with a part of the other before its own token takes it."""
        own = self._sides(token)
        good = own is not None
        if good and before != self.none:
            good = not any(
                (rank := self.ranks.get(a + b, self.none)) < taken_a and rank <= taken_b and rank != self.none
                for a, taken_a in self._sides(before)[1]
                for b, taken_b in own[0]
            )
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        self.pairs[before * self.none + token] = good
        return good

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece. The bytes up to any place have one encoding, of which the last
        token is kept; tokens are emitted where no open one reaches back over the place."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        moves, pairs, none, out = self.moves, self.pairs, self.none, []
        state, last = 0, [none]
        for byte in piece:
            state, ended = moves.get(state << 8 | byte) or self._move(state, byte)
            for length, token in ended:
                before = last[-length]
                good = pairs.get(before * none + token)
                if good or good is None and self._follows(before, token):
                    last.append(token)
                    break
            if not state:
                out += self._settled(last)
                last = last[-1:]
        return out + self._settled(last)

    def _settled(self, last: list[int]) -> list[int]:
        """The tokens up to the end of ``last``, found from the end."""
        at, found, lengths = len(last) - 1, [], self.lengths
        while at > 0:
            token = last[at]
            found.append(token)
            at -= lengths[token]
        found.reverse()
        return found


class Encoder(dict):
    """Encodes whole texts; remembers the pieces it has met, up to a bound."""

    def __init__(self, content: bytes):
        super().__init__()
        self.passed = 0
        pairs = (line.split() for line in content.splitlines() if line)
        self.transducer = Transducer({base64.b64decode(token): int(rank) for token, rank in pairs})
        self.split = regex.compile(SPLIT).findall

    def __missing__(self, piece: str) -> list[int]:
        ids = self.transducer.encode(piece.encode())
        if len(self) < PIECES:
            self[piece] = ids
        else:  # the first pieces include the frequent ones, until the texts change
            self.passed += 1
            if self.passed > 4 * PIECES:
                self.passed = 0
                self.clear()
        return ids

    def encode(self, text: str | None) -> array:
        """Ids of a text; a null text has none. Strings that look like special tokens are text."""
        return array("i", chain.from_iterable(map(self.__getitem__, self.split(text or ""))))


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    """One encoder for each Python process and vocabulary."""
    return Encoder(content)


def decoded(ids: Iterable[int], tokens: dict[int, bytes], size: int = 4096) -> Iterator[str]:
    """The text of a stream of ids, part by part.

    A token may end inside a character. The state machine keeps the open bytes for the next
    part; bytes that never become a character turn into U+FFFD.
    """
    machine, ids = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids)
    while part := list(islice(ids, size)):
        yield machine.decode(b"".join(map(tokens.__getitem__, part)))
    yield machine.decode(b"", final=True)


def with_ids(
    docs: DataFrame,
    path: str | None = None,
    text: str = "text",
    out: str = "ids",
    packed: bool = False,
    decoded_as: str | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``; null and empty texts have none.

    ``packed`` gives them as binary instead, four bytes an id with the lowest first, as training
    readers map them from a file.  ``decoded_as`` names a further column for the text that the ids
    decode to.  Without ``keep_text`` the text itself is dropped, which saves sending it back.

    ``path`` names the rank file, which only the driver reads. A column named like a new one is
    replaced. Each row stands alone, so rows may repeat and other columns hold anything.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(path or default_path()))
    docs = docs.drop(*[c for c in (out, decoded_as) if c])
    at, kept = docs.columns.index(text), [i for i, c in enumerate(docs.columns) if keep_text or c != text]
    fields = [docs.schema.fields[i] for i in kept]
    fields.append(T.StructField(out, T.BinaryType() if packed else T.ArrayType(T.IntegerType())))
    if decoded_as:
        fields.append(T.StructField(decoded_as, T.StringType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(content.value)
        parts = (batch.slice(i, ROWS) for batch in batches for i in range(0, batch.num_rows, ROWS))
        for part in parts:
            found = [own.encode(t.as_py()) for t in part.column(at)]
            if packed:
                ids = pa.array([np.asarray(f, "<u4").tobytes() for f in found], pa.binary())
            else:
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
            columns = [*(part.column(i) for i in kept), ids]
            if decoded_as:
                columns.append(pa.array(["".join(decoded(f, own.transducer.tokens)) for f in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.mapInArrow(encode, T.StructType(fields))


@lru_cache(maxsize=2)
def token_table(content: bytes) -> dict[int, bytes]:
    """The bytes of each id, which is all that decoding needs."""
    return {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in content.splitlines() if line)}


def with_text(rows: DataFrame, path: str | None = None, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text that an array of ids stands for; null ids give an empty text."""
    content = rows.sparkSession.sparkContext.broadcast(read_ranks(path or default_path()))

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        tokens = token_table(content.value)
        values = ([] if x.values is None else np.asarray(x.values).tolist() for x in column)
        return pa.array(["".join(decoded(ids, tokens)) for ids in values], pa.string())

    return rows.withColumn(out, decode(F.col(ids)))
