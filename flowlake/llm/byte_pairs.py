"""Byte-level byte-pair encoding of documents, and decoding back to the exact bytes.

A text is split into words by a pattern.  The UTF-8 bytes of each distinct word
are folded by ranked merges: of all neighbouring pieces whose concatenation has
a rank, the lowest rank is joined first, until none is left.  The new words of a
batch are folded side by side, so that texts with ever new words take little
longer, and each task looks up what it has folded before.  Decoding concatenates
the bytes of each id.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.llm.frames import packed, small_batches
from flowlake.sources.files import read_table

#: How the vocabulary splits texts.  White space is spelled out as Unicode's
#: White_Space property, because the regex module's ``\s`` takes in more.
SPACE = r"\t-\r \x85\xa0  -     　"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+"
           r"|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+")
#: No word reaches across a blank before anything but white space, so a text can be cut there first.
_BLANK = re.compile(" (?=[^" + SPACE + "])")
#: Folded parts of texts that a task keeps at most; beyond, it starts over with none.
CACHED_PARTS = 200_000
#: Bytes of texts that are split at a time; a longer text is split alone.
PORTION_BYTES = 1 << 19
#: Words that are folded side by side.
WORDS_AT_ONCE = 1 << 14
#: Bytes from which on a word is merged in passes over all its pairs.
LONG_WORD = 256

_NO_RANK = 1 << 32


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their rank, which is their id, from a ``.tiktoken`` rank file.

    Without a path, the byte-level vocabulary in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the leftmost pair of the lowest rank is joined until no pair has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long(word, ranks)
    get, edges = ranks.get, list(range(len(word) + 1))
    pairs = [get(word[i:i + 2], _NO_RANK) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) != _NO_RANK:
        i = pairs.index(lowest)
        del edges[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(word[edges[i]:edges[i + 2]], _NO_RANK)
        if i:
            pairs[i - 1] = get(word[edges[i - 1]:edges[i + 1]], _NO_RANK)
    return [ranks[word[a:b]] for a, b in zip(edges, edges[1:])]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same ids in fewer passes; each joins every pair of the lowest rank, left to right."""
    pieces = [word[i:i + 1] for i in range(len(word))]
    while len(pieces) > 1:
        pairs = [ranks.get(a + b) for a, b in zip(pieces, pieces[1:])]
        lowest = min((r for r in pairs if r is not None), default=None)
        if lowest is None:
            break
        joined, i = [], 0
        while i < len(pieces):
            if i < len(pairs) and pairs[i] == lowest:
                joined.append(pieces[i] + pieces[i + 1])
                i += 2
            else:
                joined.append(pieces[i])
                i += 1
        pieces = joined
    return [ranks[p] for p in pieces]


class Merges:
    """The merges of a vocabulary as sorted arrays, to fold many words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        joined = [(ranks[word[:i]] * self.size + ranks[word[i:]], rank) for word, rank in ranks.items()
                  for i in range(1, len(word)) if word[:i] in ranks and word[i:] in ranks]
        table = np.array(sorted(joined) + [(np.iinfo(np.int64).max, _NO_RANK)], np.int64)
        self.pairs, self.ranks = table[:, 0].copy(), table[:, 1].copy()
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)

    def _next(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of each piece ``at`` joined to the piece after it in its word."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] * self.size + ids[after]
        found = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[found] == pair) & (owner[at] == owner[after]) & (after > at), self.ranks[found], _NO_RANK)

    def fold(self, words: Sequence[bytes]) -> list[bytes]:
        """Packed ids of each word, as :func:`merge_word` finds them; every pass joins one pair in each word."""
        ids = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = self._next(ids, owner, np.arange(len(ids)))
        whole = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            going = lowest != _NO_RANK
            whole.append((owner[~going], ids[~going]))
            ids, owner, rank, lowest = ids[going], owner[going], rank[going], lowest[going]
            at = np.flatnonzero(rank == lowest)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            ids[at] = rank[at]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, owner, rank = ids[kept], owner[kept], rank[kept]
            at -= np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self._next(ids, owner, changed)
        owner, ids = (np.concatenate(parts) for parts in zip(*whole))
        packed_ids = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [packed_ids[a:b] for a, b in zip([0, *ends], ends)]


class FoldedWords(dict):
    """Packed ids by word, folded when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merge_word(word.encode("utf-8"), self.ranks), "<u4").tobytes()
        self[word] = ids
        return ids

    def fold(self, words: set[str], merges: Merges) -> None:
        """Fold ``words`` side by side, except those of the vocabulary and long ones."""
        rest = {raw for raw in map(str.encode, words) if len(raw) <= LONG_WORD} - self.ranks.keys()
        for some in batched(rest, WORDS_AT_ONCE):
            self.update(zip(map(bytes.decode, some), merges.fold(some)))


class Encoder:
    """Packed ids of whole texts; remembers the parts between blanks that it has seen."""

    def __init__(self, ranks: dict[bytes, int], merges: Merges):
        self.ranks, self.merges = ranks, merges
        self.split = regex.compile(PATTERN).findall
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        cut = [_BLANK.split(text) for text in texts]
        first = [self.split(parts.pop(0)) for parts in cut]  # no blank stands before it
        new = list(set(chain.from_iterable(cut)) - self.parts.keys())
        words = self.split("".join(f" {part}" for part in new))
        ids = FoldedWords(self.ranks)
        ids.fold(set(words).union(*first), self.merges)
        if new:
            found = list(map(ids.__getitem__, words))
            last_words = np.searchsorted(np.cumsum([*map(len, words)]), np.cumsum([len(part) + 1 for part in new]))
            ends = np.cumsum([*map(len, found)])[last_words].tolist()
            joined = b"".join(found)
            self.parts.update((part, joined[a:b]) for part, a, b in zip(new, [0, *ends], ends))
        return [b"".join(chain(map(ids.__getitem__, words), map(self.parts.__getitem__, parts)))
                for words, parts in zip(first, cut)]


def portions(texts: pa.Array) -> Iterator[list[str]]:
    """All texts in order, few enough at a time that their words take little memory; NULL counts as empty."""
    portion = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // PORTION_BYTES
    for first, end in pairwise([0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]):
        yield [text or "" for text in texts[first:end].to_pylist()]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``doc`` (the input row as a struct) and ``ids``, its whole text's token ids.

    Ids are packed as little-endian unsigned 32-bit integers in one binary
    value, the form in which training shards store them.  NULL and empty texts
    have no ids.  No special tokens: their spelling in a text is plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, Merges(ranks)))
    encoders: list[Encoder] = []  # each task fills its own copy

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(*shared.value))
        return pa.array(chain.from_iterable(map(encoders[0].encode, portions(texts))), pa.binary())

    return packed(small_batches(docs), ids=encode(text))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """The input with ``decoded``, the concatenated bytes of its packed ids.

    The ids are read once and handed on with their bytes.  So where they were
    only just encoded, Spark runs both steps in one Python process per task.
    """
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("ids binary, decoded binary")
    def decode(values: pa.Array) -> pa.Array:
        piece = shared.value.__getitem__
        decoded = [b"".join(map(piece, np.frombuffer(v.as_buffer(), "<u4").tolist())) for v in values]
        return pa.StructArray.from_arrays([values, pa.array(decoded, pa.binary())], ["ids", "decoded"])

    both = small_batches(encoded).withColumn(ids, decode(ids))
    return both.withColumns({"decoded": F.col(ids)["decoded"], ids: F.col(ids)["ids"]})


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the bytes they decode to."""
    ranks = read_ranks()
    encoded = encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    slim = encoded.select(F.col("doc.doc_id").alias("doc_id"), "ids")
    return decode_ids(slim, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
