"""Remove long passages that occur more than once, by a distributed merge sort of suffixes.

Every passage of ``length`` bytes has one anchor: the place in it whose next few
bytes have the smallest hash.  Half of the passage's other bytes or more lie on
one side of that place, so the anchor is told apart by as many bytes of that side
too.  Equal passages have equal anchors, so only suffixes at anchors that occur
again are sorted, a small part of all, and a common line in new surroundings is
not among them.  Each task
sorts its suffixes and sends them as front-coded runs, in which an entry stores
only what differs from the one before.  The runs are merged by a tournament that
knows how much each entry shares with the last one out, and never compares those
bytes again.  Suffixes of one anchor come out side by side, and the passages in
them that occur again are marked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.frames import checkpointed, packed, place_of, small_batches
from flowlake.sources.files import read_table

#: A passage counts as repeated from this many bytes on.
LENGTH = 400
#: Bytes that decide where a passage has its anchor.
SEED = 64
#: Suffixes that one merging task receives on average.
SUFFIXES_PER_TASK = 40_000
#: Bytes of suffixes that a task sorts into one run.
RUN_BYTES = 48_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_POSITION = np.uint64((1 << 28) - 1)


class Windows:
    """Hashes of all stretches of a given length in a byte string."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) <= n:
            def powers(base: int) -> np.ndarray:
                out = np.full(2 * n + 1, base, np.uint64)
                out[0] = 1
                return np.cumprod(out, dtype=np.uint64)
            self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def hashes(self, text: bytes, length: int) -> np.ndarray:
        n = len(text)
        if n < length:
            return np.empty(0, np.uint64)
        self._powers(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * self.up[:n], out=sums[1:])
        x = (sums[length:] - sums[:-length]) * self.down[:n - length + 1]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def anchors(text: bytes, windows: Windows, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Hash and place of each anchor, and the first and last start of the passages that have it.

    Passages with the longer part before a place and those with the longer part
    after it have different anchors there.
    """
    seeds = windows.hashes(text, SEED)
    wide = length - SEED + 1
    if len(seeds) < wide:
        return (np.empty(0, np.int64),) * 4
    low = (seeds & ~_POSITION) | np.arange(len(seeds), dtype=np.uint64)
    step = 1
    while 2 * step <= wide:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if wide > step:
        low = np.minimum(low[:len(low) - (wide - step)], low[wide - step:])
    at = np.arange(len(low))
    at += ((low & _POSITION).astype(np.int64) - at) & int(_POSITION)  # the position's low bits, at or after the start
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    at, last, half = at[first], np.append(first[1:], len(at)) - 1, (length - SEED) // 2
    around = windows.hashes(text, SEED + half)
    before, after = first <= at - half, last > at - half
    return (np.concatenate((around[at[before] - half], ~around[at[after]])).view(np.int64),
            np.concatenate((at[before], at[after])),
            np.concatenate((first[before], np.maximum(first[after], at[after] - half + 1))),
            np.concatenate((np.minimum(last[before], at[before] - half), last[after])))


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """How many leading bytes ``a`` and ``b`` share, given that the first ``known`` are equal."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merge(x: Iterator, y: Iterator) -> Iterator:
    """Merge two sorted runs of ``(key, shared, owners)``; ``shared`` is what a key shares with the one before.

    The head that shares more with the last key out is the smaller one.  Only
    heads that share equally much are compared, and only after that prefix.
    """
    a, b = next(x, None), next(y, None)
    i, j = 0, 0
    while a and b:
        if i == j:
            same = shared_prefix(a[0], b[0], i)
            if a[0][same:same + 1] <= b[0][same:same + 1]:
                yield a[0], i, a[2]
                j, a = same, next(x, None)
                i = a[1] if a else 0
            else:
                yield b[0], j, b[2]
                i, b = same, next(y, None)
                j = b[1] if b else 0
        elif i > j:
            yield a[0], i, a[2]
            a = next(x, None)
            i = a[1] if a else 0
        else:
            yield b[0], j, b[2]
            b = next(y, None)
            j = b[1] if b else 0
    rest, shared, source = (a, i, x) if a else (b, j, y)
    if rest:
        yield rest[0], shared, rest[2]
        yield from source


def merge_all(runs: list[Iterator]) -> Iterator:
    """A tournament of two-way merges."""
    while len(runs) > 1:
        runs = [merge(runs[i], runs[i + 1]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
    return runs[0] if runs else iter(())


def front_coded(suffixes: dict[bytes, list[tuple[int, int, int]]]) -> dict:
    """One sorted run: per key the bytes shared with the key before and the rest, and the key's owners."""
    shared, rest, owners, before = [], [], [], b""
    for key in sorted(suffixes):
        same = shared_prefix(before, key, 0)
        shared.append(same)
        rest.append(key[same:])
        owners.append(suffixes[key])
        before = key
    return {"shared": np.array(shared, np.int16).tobytes(), "sizes": np.array([len(r) for r in rest], np.int16).tobytes(),
            "rest": b"".join(rest), "counts": np.array([len(o) for o in owners], np.int32).tobytes(),
            "owners": np.array([o for own in owners for o in own], np.int64).tobytes()}


def decoded(run) -> Iterator:
    """The entries of a front-coded run, one after the other."""
    owners, key, at, first = np.frombuffer(run.owners, np.int64).reshape(-1, 3), b"", 0, 0
    for shared, size, count in zip(np.frombuffer(run.shared, np.int16).tolist(), np.frombuffer(run.sizes, np.int16).tolist(),
                                   np.frombuffer(run.counts, np.int32).tolist()):
        key = key[:shared] + run.rest[at:at + size]
        yield key, shared, owners[first:first + count]
        at, first = at + size, first + count


def _repeated_in(group: list[tuple[bytes, np.ndarray]], windows: Windows, length: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Owners and stretches (from, to, counted from the suffix's start) of the passages that occur again.

    All suffixes of the group have the same anchor.  Passages are equal only
    where they also lie equally far from it, so they are counted by that and by hash.
    """
    if len(group) == 1:
        suffix, owners = group[0]
        if len(owners) > 1:
            yield owners, 0, len(suffix)
        return
    marks, copies = [], []
    for suffix, owners in group:
        h = windows.hashes(suffix, length)
        away = owners[0][2] - np.arange(len(h))
        marks.append(h ^ (away.astype(np.uint64) * np.uint64(_BASE)))
        copies.append(np.full(len(h), len(owners)))
    _, where = np.unique(np.concatenate(marks), return_inverse=True)
    again = np.bincount(where, np.concatenate(copies))[where] > 1
    at = 0
    for (_, owners), own in zip(group, marks):
        found = again[at:at + len(own)]
        at += len(own)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], found.view(np.int8), [0]))))
        for a, b in edges.reshape(-1, 2):
            yield owners, int(a), int(b) - 1 + length


def repeated_spans(rows: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``row``, ``start`` and ``stop`` of byte spans that are covered by repeated passages; spans may overlap.

    ``rows`` has ``row`` (long) and ``doc``, a struct with the column ``text``.
    They are joined with all they have, so that Spark can use the same shuffled
    rows again where the spans are joined to them.
    """
    place = place_of(text, rows.select("doc.*"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows()
        for batch in batches:
            parts = [(r, anchors(t.encode("utf-8", "surrogatepass"), windows, length)) for r, t in zip(batch["row"], batch["text"])]
            names = ("anchor", "at", "first", "last")
            columns = {n: np.concatenate([p[1][i] for p in parts]) for i, n in enumerate(names)}
            yield pd.DataFrame({"row": np.repeat([p[0] for p in parts], [len(p[1][0]) for p in parts])} | columns)

    long_enough = small_batches(rows).select("row", F.col("doc").getField(text).alias("text")).where(F.octet_length("text") >= length)
    all_anchors = checkpointed(long_enough.mapInPandas(find, "row long, anchor long, at int, first int, last int"))
    again = all_anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = checkpointed(all_anchors.join(again, "anchor").groupBy("row").agg(
        F.collect_list("anchor").alias("anchor"), F.collect_list("at").alias("at"),
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last")))
    tasks = 1 + (wanted.agg(F.sum(F.size("anchor"))).first()[0] or 0) // SUFFIXES_PER_TASK

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = defaultdict(dict), 0

        def flush() -> Iterator[pa.RecordBatch]:
            while runs:
                task, suffixes = runs.popitem()
                run = {"task": task} | front_coded(suffixes)
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in run.values()], [*run])

        for batch in batches:
            texts = batch.column("doc").field(place)
            lists = (batch.column(n) for n in ("anchor", "at", "first", "last"))
            for row, value, *found in zip(batch.column("row").to_pylist(), texts, *lists):
                value = value.as_py().encode("utf-8", "surrogatepass")
                for anchor, at, first, last in zip(*(f.as_py() for f in found)):
                    key = anchor.to_bytes(8, "big", signed=True) + value[first:last + length]
                    runs[anchor % tasks].setdefault(key, []).append((row, first, at - first))
                    held += len(key)
                if held > RUN_BYTES:
                    yield from flush()
                    held = 0
        yield from flush()

    sent = (rows.join(wanted, "row").mapInArrow(
        sort, "task long, shared binary, sizes binary, rest binary, counts binary, owners binary")
        .repartition(tasks, "task"))

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows, runs = Windows(), defaultdict(list)
        for batch in batches:
            for run in batch.itertuples(index=False):
                runs[run.task].append(run)
        for own in runs.values():
            out = []
            for _, entries in groupby(merge_all([decoded(r) for r in own]), key=lambda e: e[0][:8]):
                group: list = []
                for key, shared, owners in entries:
                    if group and shared == len(key) == len(group[-1][0]) + 8:
                        group[-1] = (group[-1][0], np.concatenate((group[-1][1], owners)))
                    else:
                        group.append((key[8:], owners))
                for owners, a, b in _repeated_in(group, windows, length):
                    out.append(np.column_stack((owners[:, 0], owners[:, 1] + a, owners[:, 1] + b)))
            if out:
                yield pd.DataFrame(np.concatenate(out), columns=["row", "start", "stop"])

    return sent.mapInPandas(combine, "row long, start long, stop long")


def _joined(found: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    """Sorted spans with those that touch or overlap made one."""
    joined: list[dict[str, int]] = []
    for start, stop in found:
        if joined and start <= joined[-1]["stop"]:
            joined[-1]["stop"] = max(joined[-1]["stop"], int(stop))
        else:
            joined.append({"start": int(start), "stop": int(stop)})
    return joined


def _outside(value: bytes, spans: list[dict[str, int]]) -> bytes:
    """The bytes of ``value`` that no span covers."""
    edges = [0, *(e for s in spans for e in (s["start"], s["stop"])), len(value)]
    return b"".join(value[edges[i]:edges[i + 1]] for i in range(0, len(edges), 2))


def _with_found(docs: DataFrame, text: str, key: str, length: int) -> DataFrame:
    """``doc`` (the input row as a struct) and ``found``, its sorted spans of repeated passages, NULL without any."""
    rows = packed(docs, row=F.xxhash64(key, text))
    spans = (repeated_spans(rows, text, length)
             .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("found")))
    return rows.join(spans, "row", "left").select("doc", "found")


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``doc`` (the input row as a struct), ``spans`` (start and stop of each removed run of bytes) and ``kept``.

    A byte goes if a passage of ``length`` bytes that covers it starts anywhere
    else too, in the same text or another; all copies go.  ``kept`` holds the
    other bytes of the UTF-8 text.  Texts that are NULL or shorter lose nothing;
    NULL counts as empty.
    """
    @F.pandas_udf("spans array<struct<start: long, stop: long>>, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for value, a, b in zip(texts, starts, stops):
            spans = _joined(zip(a, b) if a is not None else ())
            out.append((spans, _outside(value.encode("utf-8", "surrogatepass"), spans)))
        return pd.DataFrame(out, columns=["spans", "kept"])

    return (_with_found(docs, text, key, length)
            .select("doc", cut(F.coalesce(F.col("doc").getField(text), F.lit("")), F.col("found.start"), F.col("found.stop")).alias("cut"))
            .select("doc", "cut.spans", "cut.kept"))


def drop_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character that a cut splits goes as a whole.

    The same bytes go as in :func:`without_repeats`.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([value if a is None else _outside(value.encode("utf-8", "surrogatepass"), _joined(zip(a, b))).decode("utf-8", "ignore")
                          for value, a, b in zip(texts, starts, stops)], dtype=object)

    whole = F.col("doc").getField(text)
    cut = _with_found(docs, text, key, length).select("doc", clean(whole, F.col("found.start"), F.col("found.stop")).alias("clean"))
    return cut.select(*[(F.col("clean") if c == text else F.col("doc").getField(c)).alias(c) for c in docs.columns])


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeated passages take, in how many runs, and a digest of the rest."""
    cut = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cut.select("doc.doc_id", F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
                      removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
