"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of user
and assistant turns.  Turns are kept, deleted, given the other role, or inserted
without text, and the cheapest such plan is found by dynamic programming.

Turns meet by conversation and are read in order, from the last to the first.
Between two turns, only the costs of the four places in a conversation are
carried on, also from one Arrow batch to the next, and two bytes a turn tell the
way back.  A plan is found without the texts; these are read in a second pass
that carries the plan out.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from flowlake.llm.frames import checkpointed, small_batches

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What an edit costs; a truncated turn that stays adds its own cost.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

#: Places in a conversation: before everything, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The place after a turn that is inserted or given a new role.
_AFTER = (USER, USER, ASSISTANT, USER)
#: The place after a turn that keeps its role, by place and initial.
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Costs from each place to the end when no turn is left: none, or what must be inserted.
_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

SPACE = " \t\n\v\f\r"
#: Bytes of the way back that a task holds in memory; more go to its scratch file, as Spark's own sorts do.
HELD_BYTES = 16 * 1024 * 1024
#: Turns that leave a task at a time.
TURNS_PER_BATCH = 2_000


@lru_cache(maxsize=100_000)
def _step(costs: tuple[int, ...], initial: str, delete: bool, truncated: bool) -> tuple[int, tuple[int, ...], bytes]:
    """One turn back: what all places pay at least, what each pays beyond that, and the next edit of each."""
    stays = TRUNCATED_COST if truncated else 0
    best = []
    for place in range(4):
        options = [(COSTS[DELETE] + costs[place], DELETE)]
        if not delete:
            options.append((COSTS[REROLE] + stays + costs[_AFTER[place]], REROLE))
            if (place, initial) in _KEPT:
                options.append((COSTS[KEEP] + stays + costs[_KEPT[place, initial]], KEEP))
        best.append(min(options))
    for place in (USER, ASSISTANT, START, SYSTEM):  # two insertions in a row would lead back to the same place
        best[place] = min(best[place], (COSTS[INSERT] + best[_AFTER[place]][0], INSERT))
    least = min(cost for cost, _ in best)
    edits = sum("DIKR".index(edit) << 2 * place for place, (_, edit) in enumerate(best))
    return least, tuple(cost - least for cost, _ in best), (edits | (initial == "s") << 8).to_bytes(2, "little")


def _edits(way: tempfile.SpooledTemporaryFile, turns: int) -> str:
    """The edits in order, read from the end of the way back, a block at a time."""
    place, out = START, []
    for stop in range(2 * turns, 0, -HELD_BYTES):
        start = max(0, stop - HELD_BYTES)
        way.seek(start)
        block = way.read(stop - start)
        for at in range(len(block) - 2, -1, -2):
            codes, system = block[at], block[at + 1]
            while True:
                edit = "DIKR"[codes >> 2 * place & 3]
                out.append(edit)
                if edit == KEEP:
                    place = SYSTEM if system else _AFTER[place]
                elif edit != DELETE:
                    place = _AFTER[place]
                if edit != INSERT:
                    break
    return "".join(out) + INSERT * (_END[place] // COSTS[INSERT])


class _Plan:
    """Counts and costs of one conversation, fed with its turns from the last to the first."""

    def __init__(self):
        self.costs, self.cost, self.turns = _END, 0, 0
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.top = self.low = self.later = None
        self.numbers = 0
        self.way = tempfile.SpooledTemporaryFile(max_size=HELD_BYTES)

    def add(self, turn: int | None, initial: str, last: str, copy: bool) -> None:
        blank = not last
        duplicate = copy and not blank
        truncated = not blank and not duplicate and last not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        self.illegal += self.later is not None and initial + self.later not in ("su", "ua", "au")
        self.later = initial
        if turn is not None:
            self.numbers += turn != self.low
            self.top, self.low = turn if self.top is None else self.top, turn
        least, self.costs, edits = _step(self.costs, initial, blank or duplicate, truncated)
        self.cost += least
        self.way.write(edits)
        self.turns += 1

    def row(self) -> tuple:
        gaps = self.top - self.low + 1 - self.numbers if self.numbers else 0
        with self.way:
            edits = _edits(self.way, self.turns)
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost + self.costs[START], edits


def _named(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns, with empty text for NULL, and ``name``, equal for turns of equal role and text."""
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    return rows.withColumn("name", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))


def _plans(rows: DataFrame) -> DataFrame:
    again = F.row_number().over(Window.partitionBy("conv", "name").orderBy(F.asc_nulls_first("turn"))) > 1
    slim = rows.select("conv", "turn", "role", "name", F.substring("role", 1, 1).alias("initial"),
                       F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("last")).withColumn("again", again)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([T.StructField("conv", rows.schema["conv"].dataType), *[T.StructField(c, T.LongType()) for c in counts],
                           T.StructField("audit", T.StringType())])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, own = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([now, *[pa.array([v]) for v in own.row()]], schema.names)

        for batch in batches:
            ids = batch.column("conv")
            for i, (conv, *turn) in enumerate(zip(*(column.to_pylist() for column in batch.columns))):
                if own is None or conv != now[0].as_py():
                    if own:
                        yield done()
                    now, own = ids.slice(i, 1), _Plan()
                own.add(*turn)
        if own:
            yield done()

    backwards = (F.desc_nulls_last("turn"), F.desc("role"), F.desc("name"), F.desc("again"))
    return (slim.repartition("conv").sortWithinPartitions("conv", *backwards)
            .select("conv", "turn", "initial", "last", "again").mapInArrow(plan, schema))


def repair_plans(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Per conversation: its faults, the least cost of its repair, and ``audit``, the initials of the edits.

    A turn counts with its first fault only: ``blank``, ``duplicate`` (role and text
    occur earlier) or ``truncated`` (the last character ends no sentence).
    ``illegal`` counts neighbours whose roles must not follow each other, ``gaps``
    missing turn numbers.  Of equally cheap plans, the first in the alphabet is taken.

    Turns without a number come first; equal numbers are ordered by role and
    text.  NULL in role or text counts as empty.  Turns without a conversation
    form one of their own.  An empty table has no conversations.
    """
    return _plans(_named(turns, conversation, turn, role, text)).withColumnRenamed("conv", conversation)


def _with_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a first row that holds its plan as text."""
    first = plans.select("conv", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                         F.lit(None).cast("binary").alias("name"))
    return (small_batches(first.union(rows)).repartition("conv")
            .sortWithinPartitions("conv", F.isnotnull("name"), F.asc_nulls_first("turn"), "role", "name")
            .select("conv", "role", "text", F.isnull("name").alias("plan")))


def _carried_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, edit, role and text of each repaired turn, in order; a first one without edit opens a conversation."""
    conv, plan, at, place = None, "", 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, place
        while plan[at:at + 1] == INSERT:
            at, place = at + 1, _AFTER[place]
            yield conv, INSERT, ROLES[place], ""

    for batch in batches:
        for own, role, text, is_plan in zip(*(column.to_pylist() for column in batch.columns)):
            if is_plan:
                yield from inserted()
                conv, plan, at, place = own, text, 0, START
                yield conv, None, None, None
                continue
            yield from inserted()
            edit, at = plan[at], at + 1
            if edit != DELETE:
                place = SYSTEM if edit == KEEP and role[0] == "s" else _AFTER[place]
                yield conv, edit, role if edit == KEEP else ROLES[place], text
    yield from inserted()


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: ``place`` (from 0), ``edit``, ``role`` and ``text``.

    Faults and order are those of ``repair_plans``.
    """
    rows = _named(turns, conversation, turn, role, text)
    kind = rows.schema["conv"].dataType
    schema = T.StructType([T.StructField("conv", kind), T.StructField("place", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in ("edit", "role", "text")]])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, place = [], 0
        for conv, edit, own_role, own_text in _carried_out(batches):
            if edit is None:
                place = 0
                continue
            out.append({"conv": conv, "place": place, "edit": edit, "role": own_role, "text": own_text})
            place += 1
            if len(out) == TURNS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        yield pa.RecordBatch.from_pylist(out, arrow)

    arrow = to_arrow_schema(schema)
    return _with_plans(rows, checkpointed(_plans(rows))).mapInArrow(write, schema).withColumnRenamed("conv", conversation)


def repair_report(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                  role: str = "role", text: str = "text") -> DataFrame:
    """The columns of ``repair_plans`` and ``repaired_sha256``, for each id in ``conversations``.

    The digest is that of all repaired turns as ``role:text``, joined by line
    breaks, and is updated turn by turn.  Conversations without turns have no
    faults, no edits and the digest of an empty text.
    """
    rows = _named(turns, conversation, turn, role, text)
    plans = checkpointed(_plans(rows))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, now, empty = [], [], None, True
        for conv, edit, own_role, own_text in _carried_out(batches):
            if edit is None:
                if now:
                    digests.append(now.hexdigest())
                ids.append(conv)
                now, empty = hashlib.sha256(), True
                continue
            now.update(f"{'' if empty else chr(10)}{own_role}:{own_text}".encode("utf-8"))
            empty = False
        if now:
            digests.append(now.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, arrow_type), pa.array(digests, pa.string())], ["conv", "repaired_sha256"])

    kind = rows.schema["conv"].dataType
    arrow_type = to_arrow_type(kind)
    schema = T.StructType([T.StructField("conv", kind), T.StructField("repaired_sha256", T.StringType())])
    digests = _with_plans(rows, plans).mapInArrow(digest, schema)
    known = plans.join(digests.withColumnRenamed("conv", "own"), F.col("conv").eqNullSafe(F.col("own"))).drop("own")
    every = conversations.select(F.col(conversation).alias("every")).distinct()
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), nothing.get(name, F.lit(0).cast("long"))).alias(name)

    return every.join(known, F.col("every").eqNullSafe(F.col("conv")), "left").select(
        F.col("every").alias(conversation), *[filled(c) for c in known.columns if c != "conv"])
