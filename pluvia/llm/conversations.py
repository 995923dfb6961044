"""Repair conversations whose turns got lost, repeated, blanked, cut short or given to the wrong role.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns, or nothing. Every turn is kept, given another role or deleted,
and empty turns are inserted where one is missing, at the least total cost.

The cheapest repair is a lightest derivation in a weighted hypergraph (Knuth,
1977). An item (turns covered, state) says that these last turns can be made to
follow the state. An edit of the turn before them and such an item together
derive the next item; inserted turns derive one that covers as many turns. An
agenda pops items by cost, turns covered and audit, the string of edits. Every
rule yields a larger value than it takes, so the first derivation popped for an
item is its lightest, and equal costs fall to the audit that sorts first.

Long conversations are cut into segments of turns, whose derivations between
any two states are found apart from each other and then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.storage import stored
from pluvia.operators.ordering import with_position
from pluvia.session import ship_package

#: So many turns are repaired at once.
SEGMENT_TURNS = 1024

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: What a conversation can have behind it, and the state that each role's initial leads to.
START, OPENED, ASKED, ANSWERED = range(4)
STEPS = {START: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
COMPLETE = (START, ANSWERED)
ARRIVALS = {state: [(before, role) for before, steps in STEPS.items() for role, after in steps.items() if after == state] for state in STEPS}
LEGAL_PAIRS = {"su", "ua", "au"}

#: A turn as one letter: four kinds of role, each sound, truncated, or blank or repeated.
ROLES = "sua-"
CODES = "suaxSUAX0123"

_BLANK = r"^[\x20\x09-\x0D]*+$"
_ENDED = r"[.!?][\x20\x09-\x0D]*+$"
_REPAIRS = "array<struct<leave: int, enter: int, cost: bigint, audit: string>>"
_TURNS = "conv_id long, place long, role string, text string"


def _edits(code: str) -> list[tuple[str, str, int]]:
    """Letter, initial of the role it leaves (none if deleted) and cost of every edit of a turn."""
    fault, role = divmod(CODES.index(code), len(ROLES))
    edits = [("D", "", DELETE)]
    if fault < 2:
        spoilt = TRUNCATED * fault
        edits += [("R", x, REROLE + spoilt) for x in "ua"]
        if ROLES[role] != "-":
            edits.append(("K", ROLES[role], KEEP + spoilt))
    return edits


@lru_cache(maxsize=100_000)
def segment_repairs(codes: str) -> list[tuple[int, int, int, str]]:
    """Lightest derivation between any two states, as (state after, state before, cost, audit)."""
    found = []
    for leave in STEPS:
        agenda, final = [(0, 0, "", leave)], set()
        while agenda:
            cost, covered, audit, state = heappop(agenda)
            if (covered, state) in final:
                continue
            final.add((covered, state))
            for before, role in ARRIVALS[state]:
                if role != "s":
                    heappush(agenda, (cost + INSERT, covered, f"I{audit}", before))
            if covered == len(codes):
                found.append((leave, state, cost, audit))
                continue
            for letter, written, weight in _edits(codes[-1 - covered]):
                for before in [before for before, role in ARRIVALS[state] if role == written] if written else [state]:
                    heappush(agenda, (cost + weight, covered + 1, letter + audit, before))
    return found


def _letters(audit: tuple | None) -> Iterator[str]:
    while audit:
        yield from audit[0]
        audit = audit[1]


def _sorts_before(one: tuple, other: tuple) -> bool:
    return next((a < b for a, b in zip_longest(_letters(one), _letters(other), fillvalue="") if a != b), False)


def chain_repairs(segments: list) -> tuple[int, str, int]:
    """Cost and audit of a whole conversation from its segments, and how many neighbouring turns don't fit."""
    rest = dict.fromkeys(COMPLETE, (0, None))
    for segment in reversed(segments):
        offers: dict[int, tuple] = {}
        for leave, enter, cost, audit in segment["repairs"]:
            if leave in rest:
                offer, held = (cost + rest[leave][0], (audit, rest[leave][1])), offers.get(enter)
                if held is None or offer[0] < held[0] or (offer[0] == held[0] and _sorts_before(offer[1], held[1])):
                    offers[enter] = offer
        rest = offers
    roles = "".join(segment["codes"] for segment in segments).translate(str.maketrans(CODES, ROLES * 3))
    return rest[START][0], "".join(_letters(rest[START][1])), sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False))


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns in order; a null role or text becomes one space."""
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    return with_position(known, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")])


def _faults(numbered: DataFrame) -> DataFrame:
    """The first fault of every turn: blank, duplicate, truncated or none."""
    content = [F.col("conv_id"), F.col("role"), F.unhex(F.sha2("text", 256)).alias("content")]
    turns = numbered.select(*content, "turn", "position", F.col("text").rlike(_BLANK).alias("blank"), F.col("text").rlike(_ENDED).alias("ended"))
    repeated = turns.groupBy("conv_id", "role", "content").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    fault = F.when(F.col("blank"), "blank").when(F.col("position") > F.col("first"), "duplicate").when(~F.col("ended"), "truncated")
    joined = turns.join(repeated.drop("n"), ["conv_id", "role", "content"], "left")
    return joined.select("conv_id", "turn", "position", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def _code() -> Column:
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    return F.substring(F.lit(CODES), fault * len(ROLES) + role + 1, F.lit(1))


def _plans(faults: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    A conversation's segments meet as one letter per turn and their few
    derivations; texts stay where they are.
    """
    repairs = F.udf(segment_repairs, _REPAIRS, useArrow=True)
    chained = F.udf(chain_repairs, "cost bigint, audit string, illegal bigint", useArrow=True)
    turns = F.sort_array(F.collect_list(F.struct("position", _code().alias("code"))))
    segments = faults.groupBy("conv_id", F.floor(F.col("position") / SEGMENT_TURNS).alias("segment")).agg(F.array_join(F.transform(turns, lambda t: t["code"]), "").alias("codes"))
    segments = segments.withColumn("repairs", repairs("codes"))
    whole = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "codes", "repairs"))).alias("segments"))
    whole = whole.select("conv_id", chained("segments").alias("repair")).select("conv_id", "repair.*")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == x, F.lit(False))).alias(x) for x in ("blank", "duplicate", "truncated")),
    )
    return counts.join(whole, "conv_id")


class _Writer:
    """Applies audits to turns that arrive in order, each conversation's audit before its turns."""

    def __init__(self) -> None:
        self.conversation, self.audit, self.at, self.place, self.last = None, "", 0, 0, ""
        self.rows: list[tuple] = []

    def write(self, role: str, text: str) -> None:
        self.rows.append((self.conversation, self.place, role, text))
        self.place, self.last = self.place + 1, role[:1]

    def missing_role(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.write(self.missing_role(), "")
            self.at += 1

    def begin(self, conversation: int, audit: str) -> None:
        self.insert()
        self.conversation, self.audit, self.at, self.place, self.last = conversation, audit, 0, 0, ""

    def turn(self, role: str, text: str) -> None:
        self.insert()
        letter, self.at = self.audit[self.at], self.at + 1
        if letter != "D":
            self.write(role if letter == "K" else self.missing_role(), text)

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * 4
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names=["conv_id", "place", "role", "text"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    writer = _Writer()
    for batch in batches:
        for conversation, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is None:
                writer.turn(role, text)
            else:
                writer.begin(conversation, audit)
        yield writer.taken()
    writer.insert()
    yield writer.taken()


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow each other by ``turn`` (nulls first), ties by role and text. A
    null role or text counts as one space; rows without ``conv_id`` belong to no
    conversation and are left out; other columns are ignored. Blank turns and
    those that repeat an earlier role and text must go; a turn that doesn't end
    in ``.``, ``!`` or ``?`` is truncated and costs more to keep.

    Returns two tables. The first has a row per conversation: ``conv_id``,
    ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault, ``illegal`` neighbours, ``cost`` and ``audit``,
    the edits' initials in order. The second holds the repaired turns:
    ``conv_id``, ``place`` from 0, ``role`` and ``text``, where a partition has
    whole conversations in order. An empty table gives two empty ones.
    """
    ship_package(turns.sparkSession)
    numbered = _numbered(turns)
    plans = stored(_plans(stored(_faults(numbered), "turn-faults")), "repair-plans")
    # the audit of a conversation comes right before its turns, so that texts stream by and are never gathered
    audits = plans.select("conv_id", F.lit(-1).cast("long").alias("position"), "audit")
    rows = numbered.select("conv_id", "position", "role", "text").unionByName(audits, allowMissingColumns=True)
    return plans, rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(_apply, _TURNS)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, running = None, hashlib.sha256()
    for batch in batches:
        ids, digests = [], []
        for conversation, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
            if conversation != current:
                if current is not None:
                    ids.append(current)
                    digests.append(running.hexdigest())
                current, running = conversation, hashlib.sha256()
            running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([running.hexdigest()], pa.string())], names=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of repaired conversations, as returned by ``repair_conversations``."""
    return repaired.mapInArrow(_digest, "conv_id long, sha256 string")
