"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
Turns are kept, given another role, deleted or inserted; a branch-and-bound search finds the cheapest
way and proves that no other is cheaper.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.ordering import number_within
from stratus.llm.words import WORD_PATTERN, map_arrow
from stratus.session import scratch_path, write_and_read

#: Role initials that may follow the last one kept; "" stands for the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What may come last in a sound conversation.
ENDINGS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
BLANKS = " \t\n\v\f\r"
#: Turns that one search looks at; longer conversations are searched window by window.
WINDOW = 32
#: A cheapest repair never passes the end of a window at more than 10 above the cheapest way to get there: two
#: inserted turns and one deletion turn the cheapest way into one that can go on like any other.
SLACK = 11

Label = tuple[int, str]


def suffix_bounds(turns: list[tuple[str, str]]) -> list[int]:
    """For each position, a cost that repairing the turns from there on cannot stay below.

    Blank and repeated turns must go and truncated ones cost their price.  Of two neighbours whose roles
    do not fit, one must be changed or a turn put between them, which no other such pair shares.
    """
    bounds, base, best, after_best, following = [0], 0, 0, 0, None
    for initial, fault in reversed(turns):
        if fault in "bd":
            base += DELETE
        else:
            base += TRUNCATED * (fault == "t")
            unfit = following and following[0] not in FOLLOWERS.get(initial, "")
            extra = unfit and (DELETE - TRUNCATED if "t" in fault + following[1] else INSERT) or 0
            best, after_best = max(best, after_best + extra), best
            following = (initial, fault)
        bounds.append(base + best)
    return bounds[::-1]


def search(turns: list[tuple[str, str]], starts: dict[str, Label], slack: int) -> dict[str, Label]:
    """The cheapest (cost, audit) by last role kept, for all ways that end within ``slack`` of the cheapest.

    Depth first with a stack of open prefixes.  ``seen`` holds the best prefix that reached each position and
    last role; a prefix that is no better there is given up, as is one whose cost and bound exceed the incumbent.
    """
    end, bounds = len(turns), suffix_bounds(turns)
    seen = {(0, last): label for last, label in starts.items()}
    stack = sorted(((0, last, label) for last, label in starts.items()), key=lambda node: node[2], reverse=True)
    incumbent = (float("inf"), "")
    while stack:
        at, last, label = stack.pop()
        cost, audit = label
        if seen[at, last] != label or (cost + bounds[at] - slack, audit) > incumbent:
            continue
        if at == end and (slack or last in ENDINGS):
            incumbent = min(incumbent, label)
        expected = FOLLOWERS[last][-1]
        moves = [(at, expected, (cost + INSERT, audit + "I"))]
        if at < end:
            initial, fault = turns[at]
            moves.append((at + 1, last, (cost + DELETE, audit + "D")))
            if fault not in "bd":
                cost += TRUNCATED * (fault == "t")
                moves.append((at + 1, expected, (cost + REROLE, audit + "R")))
                if initial in FOLLOWERS[last]:
                    moves.append((at + 1, initial, (cost, audit + "K")))
        moves.sort(key=lambda move: (move[2][0] + bounds[move[0]], move[2][1]), reverse=True)
        for move in moves:
            if move[:2] not in seen or move[2] < seen[move[:2]]:
                seen[move[:2]] = move[2]
                stack.append(move)
    return {last: label for (at, last), label in seen.items() if at == end}


def cheapest_repair(turns: list[tuple[str, str]]) -> Label:
    """Cost and audit of the cheapest repair; of equally cheap ones the audit that sorts first.

    A turn is its role initial (``x`` for other roles) and its fault: ``b`` blank, ``d`` duplicate,
    ``t`` truncated, ``-`` none.
    """
    settled, labels = [], {"": (0, "")}
    for start in range(0, len(turns), WINDOW):
        rest = start + WINDOW < len(turns)
        labels = search(turns[start:start + WINDOW], labels, SLACK * rest)
        shared = os.path.commonprefix([audit for _, audit in labels.values()]) if rest else ""
        settled.append(shared)
        labels = {last: (cost, audit[len(shared):]) for last, (cost, audit) in labels.items()}
    cost, audit = min(labels[last] for last in ENDINGS if last in labels)
    return cost, "".join(settled) + audit


def edits_of(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """For each edit of an audit, the place of its turn and the role it gives; null where there is none."""
    edits, at, last = [], 0, ""
    for edit in audit:
        given = None if edit in "DK" else FOLLOWERS[last][-1]
        edits.append({"edit": edit, "place": None if edit == "I" else at, "role": ROLES.get(given)})
        last = {"D": last, "K": turns[at][0] if edit == "K" else ""}.get(edit, given)
        at += edit != "I"
    return edits


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("edit", pa.string()), ("place", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        found = []
        for codes in batch.column("codes").to_pylist():
            turns = list(zip(codes[::2], codes[1::2]))
            cost, audit = cheapest_repair(turns)
            faults = codes[1::2]
            illegal = sum(b not in FOLLOWERS.get(a, "") for a, b in zip(codes[::2], codes[2::2]))
            found.append((faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit,
                          edits_of(turns, audit)))
        columns = [pa.array(column, kind) for column, kind in
                   zip(zip(*found), [pa.int64()] * 5 + [pa.string(), kinds])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *columns],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); returns a report and the repaired turns.

    The report has a row per conversation: ``gaps`` counts missing turn numbers; ``blank``, ``duplicate``
    (role and text stand earlier in the conversation) and ``truncated`` (no sentence end) count the turns whose
    first fault that is, ``illegal`` the neighbours whose roles do not fit; ``cost`` is that of the cheapest
    repair and ``audit`` its edits in order: Keep, Rerole, Delete, Insert.  The repaired turns are ``conv_id``,
    ``place``, ``edit``, ``role`` and ``text``; inserted turns have an empty text.

    Null texts and roles are taken as empty, null turn numbers come first and leave no gap, and turns that share a
    number are taken by role and text.  Rows without a ``conv_id`` form one conversation.  Other columns are
    ignored; no rows give no rows.

    The search sees two characters for each turn; texts stay in tasks that hold parts of a conversation.
    """
    spark = turns.sparkSession
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                          *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")))
    numbered = number_within(filled, "conv_id", ["turn", "role", "text"])
    initial = F.left("role", F.lit(1))
    sentence_end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).isin(".", "!", "?")
    coded = numbered.select(
        "conv_id", "place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(~F.col("text").rlike(WORD_PATTERN), "b").when(~sentence_end, "t").otherwise("-").alias("fault"),
        F.md5(F.to_json(F.struct("conv_id", "role", "text"))).alias("content"))
    repeated = coded.groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("fault"))
    coded = (coded.join(repeated, "content", "left")
             .select("conv_id", F.struct("place", "turn", F.concat("initial", fault).alias("code")).alias("row")))
    numbers = F.filter(F.transform("rows", lambda row: row["turn"]), lambda turn: turn.isNotNull())
    conversations = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "conv_id", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)),
                              F.lit(0)).cast("long").alias("gaps"),
        F.array_join(F.transform("rows", lambda row: row["code"]), "").alias("codes"))
    key = turns.schema["conv_id"].dataType.simpleString()
    repairs = write_and_read(map_arrow(
        conversations, _repair,
        f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, edits array<struct<edit: string, place: long, role: string>>"), scratch_path(spark, "repairs"))
    edits = (repairs.select("conv_id", F.posexplode("edits").alias("at", "edit")).where("edit.edit != 'D'")
             .select("conv_id", "at", "edit.*").alias("e"))
    repaired = (edits.join(numbered.alias("n"), F.col("e.conv_id").eqNullSafe(F.col("n.conv_id"))
                           & (F.col("e.place") == F.col("n.place")), "left")
                .select("e.conv_id", F.col("e.at").alias("place"), "e.edit",
                        F.coalesce("e.role", "n.role").alias("role"), F.coalesce("n.text", F.lit("")).alias("text")))
    return repairs.drop("edits"), repaired
