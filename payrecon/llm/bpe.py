"""Byte-level BPE encoding and decoding as streaming state machines.

Encoding.  The last token of every prefix of a byte string follows from the
last tokens of shorter prefixes: it is the one token that ends the prefix and
may stand after the token before it.  That turns BPE into a transducer that
reads one byte at a time.  Its state is the bytes that are not settled yet, next
to the token emitted last; a token is emitted as soon as every possible
continuation agrees on it, which takes a bounded lookahead.  States and
transitions are built when first met, from the merge ranks alone.

Decoding.  Tokens may end inside a character, so the decoder carries the state
of an unfinished UTF-8 sequence from one call to the next.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.chunks import ChunkTable, runs
from payrecon.llm.tables import free_name, per_text, read_table
from payrecon.llm.words import text_runs
from payrecon.llm.workers import kept_in_worker

#: How byte-level vocabularies of this kind cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: States a transducer keeps, about 60 MB; beyond it they are built afresh.
MAX_STATES = 50_000
#: Stands for the rank of bytes that are no token.
NO_RANK = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """BPE merges as a lazily built finite-state transducer over bytes."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks, self.max_states = ranks, max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.open = {token[:i] for token in ranks for i in range(1, len(token))}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._known_edges: dict[int, tuple[list[bytes], list[bytes]]] = {}
        self._reset()

    def _reset(self) -> None:
        self._states: dict[tuple, int] = {}
        self._open_bytes: list[tuple[bytes, tuple[int | None, ...]]] = []
        self._ends: list[tuple[int, ...]] = []
        self._steps: dict[int, list] = {}
        self._state(b"", (0,))

    def _edges(self, token: int) -> tuple[list[bytes], list[bytes]]:
        """The parts at the left and at the right end of a token while plain BPE merges it.

        Both lists are empty for a token that merging its bytes does not give.
        """
        if token not in self._known_edges:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            left, right = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NO_RANK), i) for i in range(len(parts) - 1))
                if rank == NO_RANK:
                    left, right = [], []
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    left.append(parts[0])
                if at == len(parts) - 1:
                    right.append(parts[-1])
            self._known_edges[token] = left, right
        return self._known_edges[token]

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Both tokens grow in the order of ranks.  The border falls if the parts
        beside it can be joined before either of them grows.
        """
        key = (before, token)
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) > 10 * self.max_states:
                self._pairs.clear()
            known = self._pairs[key] = self._border_stays(self._edges(before)[1], self._edges(token)[0])
        return known

    def _border_stays(self, left: list[bytes], right: list[bytes]) -> bool:
        if not left or not right:
            return False
        rank, i, j = self.ranks.get, 0, 0
        while True:
            left_grows = rank(left[i + 1]) if i + 1 < len(left) else NO_RANK
            right_grows = rank(right[j + 1]) if j + 1 < len(right) else NO_RANK
            joined = rank(left[i] + right[j], NO_RANK)
            # Of equal ranks the leftmost pair is merged first.
            if joined < left_grows and joined <= right_grows and joined != NO_RANK:
                return False
            if left_grows == right_grows == NO_RANK:
                return True
            if left_grows <= right_grows:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int, follows: bool) -> tuple[int, tuple[int, ...]]:
        """Next state and tokens settled by one more byte.

        ``last[i]`` is the last token of the first ``i`` open bytes, or None
        where that token starts before them; no later token can start there.
        ``follows`` tells whether all open bytes and the new one may be one token
        after the token emitted last.
        """
        data, last = self._open_bytes[state]
        data += bytes((byte,))
        open_starts, token = [], None
        for start, before in enumerate(last):
            if before is None:
                continue
            tail = data[start:]
            if tail in self.open:
                open_starts.append(start)
            if token is None:
                found = self.ranks.get(tail)
                if found is not None and (self._may_follow(before, found) if start else follows):
                    token = found
        last = (*last, token)
        # Tokens up to ``at`` are part of the encoding whichever bytes follow.
        borders = [] if token is None else self._borders(last)
        at = borders[0] if borders else min(open_starts)
        for start in open_starts:
            while borders and start not in borders:
                start -= len(self.tokens[last[start]])
            at = min(at, start)
        emitted = tuple(last[p] for p in reversed(borders) if 0 < p <= at)
        return self._state(data[at:], (0, *last[at + 1 :])), emitted

    def _borders(self, last: tuple[int | None, ...]) -> list[int]:
        """Borders between the tokens of all open bytes, from their end to 0."""
        out = [len(last) - 1]
        while out[-1]:
            out.append(out[-1] - len(self.tokens[last[out[-1]]]))
        return out

    def _state(self, data: bytes, last: tuple[int | None, ...]) -> int:
        key = (data, last)
        if key not in self._states:
            self._states[key] = len(self._open_bytes)
            self._open_bytes.append(key)
            self._ends.append(() if last[-1] is None else tuple(last[p] for p in reversed(self._borders(last)) if p))
        return self._states[key]

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece of text."""
        if len(self._open_bytes) > self.max_states:
            self._reset()
        state, before, out, steps, pairs = 0, -1, [], self._steps, self._pairs
        for byte in data:
            key = state << 8 | byte
            step = steps.get(key)
            if step is None:
                # The token that all open bytes would make, and the outcomes if it may not or may follow.
                step = steps[key] = [self.ranks.get(self._open_bytes[state][0] + bytes((byte,))), None, None]
            follows = True
            if step[0] is not None and before >= 0:
                follows = pairs.get((before, step[0]))
                if follows is None:
                    follows = self._may_follow(before, step[0])
            outcome = step[1 + follows]
            if outcome is None:
                outcome = step[1 + follows] = self._step(state, byte, follows)
            state, emitted = outcome
            if emitted:
                out += emitted
                before = emitted[-1]
        out += self._ends[state]
        return out


class StreamDecoder:
    """Turns token ids into text piece by piece; characters may span calls."""

    def __init__(self, tokens: dict[int, bytes]):
        self._tokens = tokens
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Text of the characters completed so far; ``final`` ends the stream."""
        return self._characters.decode(b"".join(map(self._tokens.__getitem__, ids)), final)


class Encoding:
    """Encodes whole texts: split by pattern, each piece run through the transducer."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self._split = regex.compile(pattern).findall
        self._chunks = ChunkTable(self._encode_chunks, split_stops=True)

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        encode = self.transducer.encode
        return [list(chain.from_iterable(encode(piece.encode()) for piece in self._split(chunk))) for chunk in chunks]

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        out = []
        for run in text_runs(pa.array(texts, pa.string()) if isinstance(texts, list) else texts):
            values, start, length, text = self._chunks(run)
            ids = runs(values, start, length).astype("<u4").tobytes()
            ends = 4 * np.cumsum(np.bincount(text, length, len(run)).astype(np.int64))
            out += [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        return out

    def decode(self, ids: bytes, step: int = 4096) -> Iterator[str]:
        """The text of encoded ids, in parts."""
        decoder, numbers = StreamDecoder(self.transducer.tokens), np.frombuffer(ids, "<u4")
        for at in range(0, len(numbers), step):
            yield decoder.feed(numbers[at : at + step].tolist())
        yield decoder.feed((), final=True)


@kept_in_worker
def load_encoding(path: str) -> Encoding:
    """The encoding of a rank file, built once per worker process and stage."""
    return Encoding(read_ranks(path))


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def text_tokens(text: Column, path: str) -> Column:
    """A struct of ``tokens`` and ``decoded_sha256`` for each text.

    The first holds the text's token ids as little-endian 32-bit integers, the
    second a digest of the bytes that they decode to, for checking the round
    trip.  A null or empty text has no tokens.
    """

    def encode(column: pa.Array) -> pa.Array:
        encoding = load_encoding(path)
        ids = encoding.encode(column)
        digests = [_decoded_digest(encoding, i) for i in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(digests, pa.string())],
                                          names=["tokens", "decoded_sha256"])

    return per_text(encode, "tokens binary, decoded_sha256 string")(text)


def _decoded_digest(encoding: Encoding, ids: bytes) -> str:
    digest = hashlib.sha256()
    for text in encoding.decode(ids):
        digest.update(text.encode())
    return digest.hexdigest()


def encode_documents(docs: DataFrame, path: str, text_column: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with their texts replaced by ``tokens``, ``n_tokens`` and ``decoded_sha256``.

    Other columns stay, except those named in ``drop``.  Where one of them has the
    name of a new column, the new one takes underscores until its name is free.
    """
    kept = [c for c in docs.columns if c not in (text_column, *drop)]
    held = free_name("encoded", kept)
    new = {"tokens": F.col(f"{held}.tokens"), "n_tokens": (F.octet_length(f"{held}.tokens") / 4).cast("long"),
           "decoded_sha256": F.col(f"{held}.decoded_sha256")}
    return docs.select(*kept, text_tokens(F.col(text_column), path).alias(held)).select(
        *kept, *[value.alias(free_name(name, kept)) for name, value in new.items()])


def encoded_documents(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, path or rank_path())
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), "decoded_sha256")
