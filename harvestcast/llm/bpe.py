"""Byte-pair encoding and decoding with a given vocabulary file."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import read

# Unicode white space, which separates pieces and is dropped.
SPACE = r"[\t-\r \x85\xa0  -     　]+"
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD_END = "</w>"
# Words and pieces whose ids a worker remembers before it starts afresh; long ones
# seldom come again and are not remembered.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 32
# A queue entry is one number: the rank above the symbol's position.
POSITION_BITS = 40


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others, in order, take
    the code points from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra = iter(range(256, 512))
    return [chr(b if b in plain else next(extra)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary whose words end in `</w>`."""

    def __init__(self, vocabulary: str):
        """`vocabulary`: content of a tokenizer's JSON file."""
        spec = json.loads(vocabulary)
        model = spec["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): k for k, (a, b) in enumerate(pairs)}
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.space = regex.compile(SPACE)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = byte_letters()
        self.words: dict[str, list[int]] = {}
        self.chunks: dict[str, list[int]] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges of lowest rank first, leftmost first among equals.

        The symbols form a doubly linked list; a queue holds the ranks of
        neighbours.  An entry whose neighbours have changed since is skipped.
        """
        symbols, n = [*symbols], len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = [rank << POSITION_BITS | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), 1 << POSITION_BITS)
            j = after[i]
            if j < 0 or self.ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i], symbols[j] = symbols[i] + symbols[j], ""
            after[i] = after[j]
            after[j] = -1
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (rank := self.ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(queue, rank << POSITION_BITS | a)
        return [s for s in symbols if s]

    @staticmethod
    def remember(known: dict[str, list[int]], text: str, ids: list[int]) -> None:
        if len(text) <= LONGEST_REMEMBERED:
            if len(known) >= REMEMBERED:
                known.clear()
            known[text] = ids

    def word(self, word: str) -> list[int]:
        if (found := self.words.get(word)) is None:
            symbols = [self.letters[b] for b in word.encode()]
            symbols[-1] += WORD_END
            found = [self.ids[s] for s in self.merge(symbols) if s in self.ids]
            self.remember(self.words, word, found)
        return found

    def chunk(self, chunk: str) -> list[int]:
        """Ids of a text without white space."""
        if (found := self.chunks.get(chunk)) is None:
            found = [i for w in self.pieces.findall(chunk) for i in self.word(w)]
            self.remember(self.chunks, chunk, found)
        return found

    def split(self, text: str) -> list[str]:
        """Pieces between white space; `str.split` also cuts at four control characters that are none."""
        if not any(x in text for x in SEPARATORS):
            return text.split()
        return [x for x in self.space.split(text) if x]

    def encode(self, text: str) -> array:
        ids = array("I")
        for k, part in enumerate(self.marks.split(text)):
            if k % 2:
                ids.append(self.special[part])
                continue
            if not part.isascii():
                # capital sigma maps to the plain small one wherever it stands
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            chunks = self.split(part.lower())
            found = [*map(self.chunks.get, chunks)]
            if None in found:
                found = [self.chunk(c) if known is None else known for c, known in zip(chunks, found)]
            ids.extend(chain.from_iterable(found))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings in order, a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encoded(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, ids (array of int) and the text decoded from them, for every whole text.

    Null texts count as empty: no ids and an empty decoded text.  Repeated
    rows are encoded each; an empty table gives an empty result; other columns
    of `docs` are ignored.
    """
    return _with_bpe(docs, vocabulary_path, "ids array<int>, decoded string",
                     lambda ids, text: (ids.tolist(), text), (pa.list_(pa.int32()), pa.string()))


def encoded_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids (32-bit little-endian) and of the decoded text."""
    return _with_bpe(docs, vocabulary_path, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     lambda ids, text: (len(ids), hashlib.sha256(_little_endian(ids)).hexdigest(),
                                        hashlib.sha256(text.encode()).hexdigest()),
                     (pa.int64(), pa.string(), pa.string()))


def _little_endian(ids: array) -> bytes:
    if array("I", [1]).tobytes()[0] != 1:
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


def _with_bpe(docs: DataFrame, vocabulary_path: str, schema: str, row, kinds: tuple) -> DataFrame:
    with open(vocabulary_path, encoding="utf-8") as f:  # about 2 MB, sent to the workers once
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", *(x.split()[0] for x in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(vocabulary.value)
        for batch in batches:
            texts = (bpe.encode((x or b"").decode("utf-8", "replace")) for x in batch.column("text").to_pylist())
            rows = [row(ids, bpe.decode(ids)) for ids in texts]
            columns = zip(*rows) if rows else ([] for _ in kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id long, {schema}")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document under the word-end vocabulary in $TOKENIZER_DIR."""
    return encoded_digests(read(spark, base, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
