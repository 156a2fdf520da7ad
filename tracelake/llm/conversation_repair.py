"""Repair of the turn structure of conversations, at least cost and with an audit trail.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Each turn is reduced to one letter for its role and fault, a conversation to its
letters: its signature.  Signatures are minimised from the end, as in an acyclic word graph: all
that end alike share the nodes of that end.  What it costs to finish from a node, and with which
edits, depends on the node and on the last role alone, so it is worked out once for all conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.storage import stored

SPACE = " \t\n\x0b\x0c\r"
#: What an edit costs, and what an unfinished turn that stays adds.
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: Letters of the edits, in the order that settles ties.
DELETED, INSERTED, KEPT, REROLED = "DIKR"

#: Last role so far: none, system, user or assistant; a conversation may end after none or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The state that a turn of a role leads to, where it may stand.
NEXT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}


class Step(NamedTuple):
    """The cheapest way on from a node and state: cost to the end, first edit and the state it leads to."""

    cost: int
    edit: str
    state: int


Node = list[Step]


def _with_inserts(steps: Node) -> Node:
    """Also consider new turns before what ``steps`` do; two in a row are enough to reach any state."""
    out = list(steps)
    for state in (USER, ASSISTANT, START, SYSTEM):
        # The other one of user and assistant is read before inserts: two inserts lead back to the same state.
        after = ASSISTANT if state == USER else USER
        onward = steps[after] if state in (USER, ASSISTANT) else out[after]
        out[state] = min(steps[state], Step(INSERT + onward.cost, INSERTED, after))
    return out


#: The node of an empty rest; a state in which no conversation may end costs inserted turns.
_NEVER = 1 << 60
END: Node = _with_inserts([Step(0, "", START), Step(_NEVER, "", SYSTEM), Step(_NEVER, "", USER), Step(0, "", ASSISTANT)])


def node_before(letter: str, rest: Node) -> Node:
    """The node whose next turn has ``letter`` and continues with ``rest``.

    Letters are s, u, a and x for the roles system, user, assistant and any other, in upper case
    when the text is unfinished, and d for a turn that has to go.
    """
    steps = []
    for state in range(4):
        ways = [Step(DELETE + rest[state].cost, DELETED, state)]
        if letter != "d":
            extra = UNFINISHED if letter.isupper() else 0
            kept = NEXT.get(letter.lower(), {}).get(state)
            if kept is not None:
                ways.append(Step(extra + rest[kept].cost, KEPT, kept))
            given = ASSISTANT if state == USER else USER
            ways.append(Step(REROLE + extra + rest[given].cost, REROLED, given))
        # Of equal costs the first letter wins; each letter leads to one state only.
        steps.append(min(ways))
    return _with_inserts(steps)


def edits_of(nodes: list[Node]) -> tuple[int, str, list[int], list[str | None]]:
    """Cost, audit trail, and for each repaired turn its source (from 1, 0: new) and its new role, if any.

    ``nodes`` holds the node of each ending, the empty one first.
    """
    left, state = len(nodes) - 1, START
    audit, sources, roles = [], [], []
    while True:
        edit, after = nodes[left][state].edit, nodes[left][state].state
        if not edit:
            return nodes[-1][START].cost, "".join(audit), sources, roles
        audit.append(edit)
        if edit != DELETED:
            sources.append(0 if edit == INSERTED else len(nodes) - left)
            roles.append(None if edit == KEPT else ROLE_NAMES[after])
        left -= edit != INSERTED
        state = after


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair plans of signatures that come sorted by their reversal, so endings in common follow each other."""
    before, nodes = "", [END]
    for batch in batches:
        signatures = batch["signature"].to_pylist()
        plans = []
        for signature in signatures:
            letters = signature[::-1]
            shared = 0
            while shared < min(len(before), len(letters)) and before[shared] == letters[shared]:
                shared += 1
            del nodes[shared + 1 :]
            for letter in letters[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            before = letters
            plans.append(edits_of(nodes))
        costs, audits, sources, roles = zip(*plans) if plans else ((), (), (), ())
        yield pa.record_batch({
            "signature": batch["signature"].cast(pa.string()), "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string()),
            "sources": pa.array(sources, pa.list_(pa.int32())), "roles": pa.array(roles, pa.list_(pa.string())),
        })


def _gathered(rows: DataFrame) -> DataFrame:
    """One row a conversation: its turns in order, each with its first fault."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = rows.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    # Both the search for repeats and the gathering use this one shuffle.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turns = turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", fault.alias("fault")))).alias("turns")
    )


def _letter(turn: Column) -> Column:
    initial = F.left(turn["role"], F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(turn["fault"].isin("blank", "duplicate"), "d").when(turn["fault"] == "truncated", F.upper(role)).otherwise(role)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Find faults in each conversation and repair it at least cost.

    ``rows`` holds ``conv_id, turn, role, text``; other columns are ignored.  Turns are taken by
    ``turn`` (NULL first), then role and text.  A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (ends in no full stop, exclamation
    or question mark).  A NULL role or text is empty; rows with a NULL ``conv_id`` are one conversation.

    Blank and repeated turns are deleted.  Others may stay, get another role or be deleted, and
    empty turns may be inserted.  ``audit`` lists the edits of the cheapest repair by their initials
    (Keep, Rerole, Delete, Insert); of equally cheap ones, the first in ASCII order.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` and ``repaired``,
    the turns as an array of ``role, text``.  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles may not follow each other.  A conversation is one record, like a
    document: its turns stand in one row.
    """
    found = _gathered(rows)
    found = stored(found.withColumn("signature", F.array_join(F.transform("turns", _letter), "")), "conversations")
    endings = found.select("signature").distinct().repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    plans = stored(endings.mapInArrow(_planned, "signature string, cost long, audit string, sources array<int>, roles array<string>"), "plans")

    numbers = F.array_compact("turns.turn")
    span = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    initials = F.transform("turns", lambda t: F.left(t["role"], F.lit(1)))
    # The last turn has no neighbour: its pair is NULL and does not count.
    pairs = F.zip_with(initials, F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))
    count = lambda fault: F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("long").alias(fault)

    def turn(source: Column, role: Column) -> Column:
        old = F.get("turns", source - 1)
        return F.struct(F.coalesce(role, old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return found.join(plans, "signature").select(
        "conv_id", F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "cost", "audit", F.zip_with("sources", "roles", turn).alias("repaired"),
    )
