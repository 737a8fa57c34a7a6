"""Byte-pair encoding and decoding with the vocabulary of a tokenizers JSON file."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tierbook.llm.tables import id_and_text, read_table
from tierbook.llm.words import text_slices

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Encoded pieces that a task remembers before it starts afresh.
REMEMBERED = 500_000
#: The same where ids and texts of a slice need memory beside them.
REMEMBERED_WITH_TEXTS = 100_000
#: Bytes of text encoded at a time: what lies beside the texts stays small enough for a processor's cache.
ENCODED_BYTES = 500_000
_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same cuts for texts up to U+024F, with the character classes written out: twice as fast.
_LETTERS, _DIGITS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_LATIN_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_SPACES}{_LETTERS}{_DIGITS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_BEYOND_LATIN = re.compile("[^\0-ɏ]")
#: Pieces of up to so many bytes are merged together with others of their width, so many at a time; longer ones alone.
_WIDTHS, _TOGETHER = (6, 9, 13, 20, 32), 8_192
#: No pair of symbols, and no rank.
_NEVER = np.iinfo(np.int64).max
#: Stands for letters and digits younger than the vocabulary's character tables, which count as signs there.
_UNASSIGNED = "͸"


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.fresh.append(piece)
        self[piece] = number = len(self)
        return number


class BytePairs:
    """Encodes and decodes texts. A worker keeps its copy, and so the pieces it remembers, from task to task."""

    def __init__(self, definition: str, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered
        described = json.loads(definition)
        vocabulary, letters = described["model"]["vocab"], _byte_letters()
        back = {ord(letter): byte for byte, letter in letters.items()}
        self.single = [vocabulary[letters[b]] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(described["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.singles = np.array(self.single, np.int64)
        pairs = np.array([(left << 32 | right, rank, joined) for (left, right), (rank, joined) in self.merges.items()], np.int64).reshape(-1, 3)
        # the last entry is no pair, and takes all that are not found
        pairs = np.r_[pairs[np.argsort(pairs[:, 0])], [[_NEVER, _NEVER, -1]]]
        self.pair, self.rank, self.joined = np.ascontiguousarray(pairs.T)
        self.added = {token["content"]: token["id"] for token in described.get("added_tokens", [])}
        self.strings = {number: bytes(back[ord(c)] for c in string) for string, number in vocabulary.items()}
        self.strings |= {number: content.encode() for content, number in self.added.items()}
        split = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(split)})") if split else None
        self.forget()

    def forget(self) -> None:
        """Clears the remembered pieces: numbers by piece, and the ids of each number in one flat list."""
        self.number = _Numbers()
        self.flat = array("i")
        self.ends = array("q", [0])

    def merge(self, piece: bytes) -> list[int]:
        """Joins neighbouring symbols, lowest merge rank and then leftmost first.

        The symbols form a doubly linked list. The queue holds possible merges; an
        entry whose symbols have changed since it was queued is stale and skipped.
        """
        single, merges, end = self.single, self.merges, len(piece)
        symbols = [single[b] for b in piece]
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(*found, i, symbols[i], symbols[i + 1]) for i in range(end - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, joined, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= end or symbols[j] != right:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((joined, symbols[k])):
                    heapq.heappush(queue, (*found, i, joined, symbols[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], joined))):
                heapq.heappush(queue, (*found, h, symbols[h], joined))
        return [symbol for symbol in symbols if symbol >= 0]

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the merge of each two neighbours stands in `pair`; its last entry where there is none."""
        wanted = np.where((left >= 0) & (right >= 0), left << 32 | right, _NEVER)
        at = np.searchsorted(self.pair, wanted)
        return np.where(self.pair[at] == wanted, at, len(self.pair) - 1)

    def merge_together(self, pieces: list[bytes]) -> np.ndarray:
        """Does what `merge` does for many short pieces at once: a row of symbols for each, filled up with -1.

        Every round makes the next merge of all pieces that still have one.
        """
        width = max(map(len, pieces))
        symbols = self.singles[np.frombuffer(b"".join([piece.ljust(width) for piece in pieces]), np.uint8).reshape(-1, width)]
        column = np.arange(width)
        symbols[column >= np.array([len(piece) for piece in pieces])[:, None]] = -1
        done, rows = symbols.copy(), np.arange(len(pieces))
        symbols = np.pad(symbols, ((0, 0), (1, 1)), constant_values=-1)  # every symbol has two neighbours
        found = self.find(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            ranks = self.rank[found]
            at = ranks.argmin(axis=1)
            open_ = ranks[np.arange(len(rows)), at] < _NEVER
            done[rows[~open_]] = symbols[~open_, 1:-1]
            rows, symbols, found, at = rows[open_], symbols[open_], found[open_], at[open_]
            each = np.arange(len(rows))
            joined = self.joined[found[each, at]]
            # the right one of the two goes, and all after it move up
            symbols[:, :-1] = np.where(np.arange(width + 1) > at[:, None], symbols[:, 1:], symbols[:, :-1])
            found[:, :-1] = np.where(np.arange(width) > at[:, None], found[:, 1:], found[:, :-1])
            symbols[each, at] = joined
            found[each, at - 1] = self.find(symbols[each, at - 1], joined)
            found[each, at] = self.find(joined, symbols[each, at + 1])
        return done

    def pieces(self, text: str) -> list[str]:
        """Cuts a text where no merge may cross; special tokens stand alone."""
        if self.special and any(content in text for content in self.added):
            return [p for part in self.special.split(text) for p in ([part] if part in self.added else self.pieces_between(part))]
        return self.pieces_between(text)

    def pieces_between(self, text: str) -> list[str]:
        if not _BEYOND_LATIN.search(text):
            return _LATIN_PIECES.findall(text)
        if (young := {ord(c): _UNASSIGNED for c in set(text) if c > "԰" and unicodedata.category(c) == "Cn"}):
            return [text[m.start() : m.end()] for m in _PIECES.finditer(text.translate(young))]
        return _PIECES.findall(text)

    def learn(self, fresh: list[str]) -> None:
        """Appends the ids of new pieces to those remembered."""
        coded = [piece.encode() for piece in fresh]
        sizes = np.array([0 if piece in self.added else len(code) for piece, code in zip(fresh, coded, strict=True)])
        counts, parts = np.zeros(len(fresh), np.int64), []
        for low, high in zip((0, *_WIDTHS), _WIDTHS):
            chosen = np.flatnonzero((sizes > low) & (sizes <= high))
            for at in range(0, len(chosen), _TOGETHER):
                rows = chosen[at : at + _TOGETHER]
                symbols = self.merge_together([coded[i] for i in rows.tolist()])
                counts[rows] = (symbols >= 0).sum(axis=1)
                parts.append((rows, symbols[symbols >= 0]))
        for i in np.flatnonzero((sizes == 0) | (sizes > _WIDTHS[-1])).tolist():
            ids = np.array([self.added[fresh[i]]] if fresh[i] in self.added else self.merge(coded[i]), np.int64)
            counts[i] = len(ids)
            parts.append((np.array([i]), ids))
        ends = np.cumsum(counts)
        flat = np.empty(int(counts.sum()), np.int32)
        for rows, ids in parts:
            own = counts[rows]
            flat[np.arange(len(ids)) + np.repeat((ends - counts)[rows] - (np.cumsum(own) - own), own)] = ids
        self.ends.frombytes((ends + self.ends[-1]).tobytes())
        self.flat.frombytes(flat.tobytes())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end."""
        if len(self.number) > self.remembered:
            self.forget()
        numbers, counts, number_of = array("q"), [0], self.number.__getitem__
        for text in texts:
            numbers.extend(map(number_of, self.pieces(text)))
            counts.append(len(numbers))
        if self.number.fresh:
            self.learn(self.number.fresh)
            self.number.fresh = []
        number, ends, flat = np.frombuffer(numbers, np.int64), np.frombuffer(self.ends, np.int64), np.frombuffer(self.flat, np.int32)
        lengths = (ends[1:] - ends[:-1])[number] if len(number) else number
        bounds = np.r_[0, np.cumsum(lengths)]
        at = np.arange(bounds[-1]) + np.repeat(ends[number] - bounds[:-1], lengths)
        return flat[at], bounds[counts]

    def decode(self, ids: list[int]) -> str:
        """Concatenates the ids' strings; unknown ids give nothing, broken characters the replacement character."""
        return b"".join([self.strings.get(i, b"") for i in ids]).decode("utf-8", "replace")


def kept_pairs(kept: dict) -> BytePairs:
    """The coder built from a broadcast definition, kept beside it while the worker lives."""
    if "pairs" not in kept:
        kept["pairs"] = BytePairs(kept["definition"], kept.get("remembered", REMEMBERED))
    return kept["pairs"]


def read_definition(path: str | None = None) -> str:
    """The vocabulary's JSON text, by default from the folder in the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """Returns doc_id and ids, the token ids of the text, one row per input row. A null text counts as empty, and has none."""
    shared = documents.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = kept_pairs(shared.value)
        for batch in text_slices(batches, ENCODED_BYTES):
            ids, bounds = pairs.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))], names=["doc_id", "ids"])

    return id_and_text(documents).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds `text`, decoded from the column `ids`, to doc_id and ids. Null ids decode to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast({"definition": definition})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = kept_pairs(shared.value)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [pairs.decode(ids or []) for ids in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoding_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Encodes every text and decodes it again: number of ids and digests of the ids and of the decoded text.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256 with one row per input row, repeated rows included. Null and
    empty texts have no tokens. The ids never leave the task that made them.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"definition": definition, "remembered": REMEMBERED_WITH_TEXTS})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = kept_pairs(shared.value)
        decimal = {number: str(number) for number in pairs.strings}
        for batch in text_slices(batches, ENCODED_BYTES):
            ids, bounds = pairs.encode(batch.column("text").to_pylist())
            ids, bounds, found = ids.tolist(), bounds.tolist(), []
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                own = ids[begin:end]
                joined = ",".join(map(decimal.__getitem__, own))
                found.append((len(own), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(pairs.decode(own).encode()).hexdigest()))
            n, of_ids, of_text = zip(*found, strict=True)
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(documents).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts of all documents."""
    return encoding_digests(read_table(spark, folder, "documents"), read_definition())
