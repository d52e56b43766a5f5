"""Byte-pair encoding and decoding of texts of any length in constant memory.

A text is encoded from left to right. Merges that text still to come could cause
reach back only a limited way, the lookahead, which follows from the merge
list. Tokens that end further back are final and are given out at once, so only
the last stretch of a text is ever held. Decoding keeps no more than the bytes
of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice, repeat
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cardledger.llm import tokens
from cardledger.session import ship_package

#: Characters of text, or bytes of one unbroken stretch, that are taken at a time.
BLOCK = 1 << 16
#: Stretches whose ids a process remembers, and their longest length.
REMEMBERED, LONGEST = 800_000, 64
#: How a plain text is split into stretches within which bytes may merge.
SPLIT = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Places where a new stretch starts whatever comes before and after.
BREAK = re.compile(r"(?<=[A-Za-z])(?=[\0-@[-`{-\x7f])|(?<=[0-9])(?=[\0-/:-\x7f])|(?<=\S)(?=[ \n])")
BLOCKS = "doc_id long, block int, ends boolean, ids binary"
TEXTS = "doc_id long, block int, ends boolean, text string"
_TEXTS = pa.schema([("doc_id", pa.int64()), ("block", pa.int32()), ("ends", pa.bool_()), ("text", pa.string())])
_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


class Transducer:
    """Encodes and decodes with a byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} has special tokens that take neighbouring text")
        symbols = tokens.byte_symbols()
        self.special = {t["content"]: t["id"] for t in added}
        self.split_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        ids = {bytes(symbols[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
        self.spelling = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        #: Rank of each merge, and for each merged token its rank and its two parts.
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(symbols[c] for c in t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            self.ranks[ids[left], ids[right]] = rank
            self.parts[ids[left + right]] = rank, ids[left], ids[right]
        self.lookahead = self._lookahead()
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that stood at one edge of a token while it was built, each with the rank of the merge that ended it."""
        ended = float("inf")
        while True:
            yield token, ended
            if token not in self.parts:
                return
            ended, token = self.parts[token][0], self.parts[token][side]

    def _lookahead(self) -> int:
        """Bytes before the end of a text whose tokens may still change when the text goes on.

        A change moves left when a token merges with a changed right neighbour.
        The next such merge must have a later rank, and its right part must begin
        with the token merged before; the longest such chain is the bound.
        """
        reach: dict[int, int] = {}
        for (left, right), rank in self.ranks.items():
            for token, _ in [(left, 0), (right, 0)]:
                if token in self.parts and self.parts[token][0] >= rank:
                    raise ValueError("the merge list uses a token before it is made")
            behind = max(reach.get(token, 0) for token, _ in self._edge(right, 1))
            reach[left] = max(reach.get(left, 0), len(self.spelling[left]) + behind)
        return max(reach.values(), default=0)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens keep the border between them while both are built."""
        fits = self.fits.get((left, right))
        if fits is None:
            if len(self.fits) > 4 * REMEMBERED:
                self.fits = {}
            fits = self.fits[left, right] = not any(
                (rank := self.ranks.get((a, b))) is not None and rank < ended_a and rank <= ended_b
                for a, ended_a in self._edge(left, 2)
                for b, ended_b in self._edge(right, 1)
            )
        return fits

    def merge(self, blocks: Iterable[bytes]) -> Iterator[int]:
        """Ids of one unbroken stretch, given in blocks.

        For every prefix there is just one last token that stays apart from the
        last token of the prefix before it.
        """
        last: dict[int, tuple[int, int]] = {}
        final, before, length = 0, -1, 0
        matches = self.automaton.iter("")

        def settled(until: int) -> list[int]:
            nonlocal final, before
            found, end = [], length
            while end > final:
                token, size = last[end]
                if end <= until:
                    found.append((token, end))
                end -= size
            if found:
                before, final = found[0]
            return [token for token, _ in reversed(found)]

        for block in blocks:
            matches.set(block.decode("latin-1"), length == 0)
            for place, (token, size) in matches:
                end = place + 1
                start = end - size
                if end in last or start < final:
                    continue
                left = before if start == final else last[start][0]
                if left < 0 or self._stay_apart(left, token):
                    last[end] = token, size
            length += len(block)
            yield from settled(length - self.lookahead)
            last = {end: own for end, own in last.items() if end > final}
        yield from settled(length)

    def _pieces(self, text: str) -> list[str]:
        """The stretches of a text within which bytes may merge."""
        if tokens.NOT_PLAIN.search(text):
            # The library's own splitting knows the same characters as letters as its encoder does.
            return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def _short(self, piece: str) -> bytes:
        """Ids of a short stretch: ``merge`` without blocks."""
        raw, fits = piece.encode(), self.fits
        last, before = [-1] * (len(raw) + 1), [0] * (len(raw) + 1)
        for place, (token, size) in self.automaton.iter(raw.decode("latin-1")):
            end = place + 1
            if last[end] < 0:
                start = end - size
                left = last[start]
                if not start or left >= 0 and (fits[left, token] if (left, token) in fits else self._stay_apart(left, token)):
                    last[end], before[end] = token, start
        found, end = [], len(raw)
        while end:
            found.append(last[end])
            end = before[end]
        found.reverse()
        return pack(f"<{len(found)}I", *found)

    def _ordinary(self, text: str) -> Iterator[bytes]:
        """Ids of a text without special tokens."""
        start = 0
        while start < len(text):
            border = BREAK.search(text, start + BLOCK)
            end = border.start() if border else len(text)
            pieces = self._pieces(text[start:end])
            start = end
            if len(self.known) > REMEMBERED:
                self.known = {}
            for piece in set(pieces).difference(self.known):
                if len(piece) <= LONGEST:
                    self.known[piece] = self._short(piece)
            if max(map(len, pieces)) <= LONGEST:
                yield b"".join(map(self.known.__getitem__, pieces))
                continue
            for piece in pieces:
                if len(piece) <= LONGEST:
                    yield self.known[piece]
                else:
                    found = self.merge(piece[i : i + BLOCK].encode() for i in range(0, len(piece), BLOCK))
                    while run := np.fromiter(islice(found, BLOCK), "<u4").tobytes():
                        yield run

    def encode(self, text: str | None) -> Iterator[bytes]:
        """Runs of ids (little-endian, 32 bits each), one after the other; none for a null or empty text."""
        start = 0
        for found in self.split_special.finditer(text or ""):
            yield from self._ordinary(text[start : found.start()])
            yield self.special[found[0]].to_bytes(4, "little")
            start = found.end()
        yield from self._ordinary(text[start:] if start else text or "")

    def decode(self, runs: Iterable[bytes]) -> Iterator[str]:
        """The text of runs of ids. Bytes that are no UTF-8 become replacement characters; unknown ids are left out."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for run in runs:
            spelling = map(self.spelling.get, np.frombuffer(run, "<u4").tolist(), repeat(b""))
            yield state.decode(b"".join(spelling))
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def load(path: str) -> Transducer:
    """The transducer of a vocabulary file, built once in each process."""
    return Transducer(path)


def _blocks(runs: Iterator[bytes]) -> Iterator[tuple[bool, bytes]]:
    """Runs joined into blocks, at least one; the last is marked."""
    held, size = [], 0
    for run in runs:
        if size >= 4 * BLOCK:
            yield False, b"".join(held)
            held, size = [], 0
        held.append(run)
        size += len(run)
    yield True, b"".join(held)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    transducer = load(vocabulary)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "block", "ends", "ids"])

    rows, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for block, (ends, ids) in enumerate(_blocks(transducer.encode(text.as_py()))):
                rows.append((doc_id, block, ends, ids))
                size += len(ids)
                if size > 64 * BLOCK:
                    yield batch_of(rows)
                    rows, size = [], 0
    if rows:
        yield batch_of(rows)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[bytes]]]:
    """Each document with its blocks, which must be used up before the next document."""
    rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True))

    def blocks(ends: bool, ids: pa.Scalar) -> Iterator[bytes]:
        yield ids.as_py()
        while not ends:
            _, ends, ids = next(rows)
            yield ids.as_py()

    for doc_id, ends, ids in rows:
        yield doc_id, blocks(ends, ids)


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    for doc_id, blocks in _documents(batches):
        held = ""
        block = 0
        for text in load(vocabulary).decode(blocks):
            if len(held) >= BLOCK:
                yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "block": block, "ends": False, "text": held}], _TEXTS)
                held, block = "", block + 1
            held += text
        yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "block": block, "ends": True, "text": held}], _TEXTS)


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, block, ends, ids): each document's ids in blocks of limited size, in order; ``ends`` marks its last one.

    The ids equal those of the ``tokenizers`` library without added special
    tokens; names of special tokens in a text become their ids, as there. A null
    or empty text has one block without ids. Null doc_ids and repeated rows are
    encoded like others; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(documents["doc_id"].cast("long"), documents["text"].cast("string"))
    return rows.mapInArrow(partial(_encode, vocabulary=vocabulary), BLOCKS)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, block, ends, text): the texts of ids in the form and order that ``encode_texts`` gives."""
    ship_package(encoded.sparkSession)
    return encoded.select("doc_id", "block", "ends", "ids").mapInArrow(partial(_decode, vocabulary=vocabulary), TEXTS)


def _round_trip(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Checksums of each document's ids and of the text they decode to, updated block by block."""
    rows = []
    for doc_id, blocks in _documents(_encode(batches, vocabulary)):
        ids, text, length = hashlib.sha256(), hashlib.sha256(), 0

        def seen(block: bytes) -> bytes:
            nonlocal length
            length += len(block) // 4
            ids.update(block)
            return block

        for part in load(vocabulary).decode(map(seen, blocks)):
            text.update(part.encode())
        rows.append({"doc_id": doc_id, "n_tokens": length, "ids_sha256": ids.hexdigest(), "decoded_sha256": text.hexdigest()})
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_pylist(rows, _DIGESTS)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _DIGESTS)


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents and decode them again: number of tokens and checksums of ids and text."""
    ship_package(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return documents.mapInArrow(
        partial(_round_trip, vocabulary=tokens.default_path("byte_bpe_50k.json")),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
