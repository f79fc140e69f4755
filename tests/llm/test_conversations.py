"""Repairing and formatting conversations.  All turns here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from stratus.llm import chat_format, conversation_repair
from stratus.llm.ordering import number_within

SOUND = re.compile("(s?(ua)+)?")


def exhaustive(turns):
    """The cheapest (cost, audit) among all edits with up to three inserted turns in a row."""
    inserts = ["", "u", "a", "ua", "au", "uau", "aua"]
    best = (10 ** 9, "")
    choices = []
    for initial, fault in turns:
        own = [(4, "D", "")]
        if fault not in "bd":
            late = 3 * (fault == "t")
            own += [(late, "K", initial), (3 + late, "R", "u"), (3 + late, "R", "a")]
        choices.append(own)
    for rows in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            roles = added[0] + "".join(row[2] + more for row, more in zip(rows, added[1:]))
            if SOUND.fullmatch(roles):
                cost = sum(row[0] for row in rows) + 3 * sum(map(len, added))
                audit = "I" * len(added[0]) + "".join(row[1] + "I" * len(m) for row, m in zip(rows, added[1:]))
                best = min(best, (cost, audit))
    return best


def by_position(turns):
    """The cheapest (cost, audit) by dynamic programming over positions, without any bound."""
    labels = {"": (0, "")}

    def with_inserts(labels):
        for _ in range(3):
            for last, (cost, audit) in list(labels.items()):
                role = "a" if last == "u" else "u"
                labels[role] = min(labels.get(role, (10 ** 9, "")), (cost + 3, audit + "I"))
        return labels

    for initial, fault in turns:
        after = {}
        for last, (cost, audit) in with_inserts(labels).items():
            role, late = "a" if last == "u" else "u", 3 * (fault == "t")
            ways = [(last, (cost + 4, audit + "D"))]
            if fault not in "bd":
                ways.append((role, (cost + 3 + late, audit + "R")))
                if initial == role or (initial == "s" and last == ""):
                    ways.append((initial, (cost + late, audit + "K")))
            for reached, label in ways:
                after[reached] = min(after.get(reached, label), label)
        labels = after
    labels = with_inserts(labels)
    return min(labels[last] for last in ("", "a") if last in labels)


def test_cheapest_repair_equals_trying_all_edits():
    kinds = [initial + fault for initial in "suax" for fault in "-td"]
    for turns in itertools.chain.from_iterable(itertools.product(kinds, repeat=n) for n in range(3)):
        assert conversation_repair.cheapest_repair(turns) == exhaustive(turns), turns


@pytest.mark.parametrize("faults", ["-", "---t", "--tbd"])
def test_long_conversations_are_repaired_at_the_least_cost(faults):
    rng = random.Random(7)
    for length in [5, 31, 32, 33, 64, 150, 400]:
        for roles in ("ua", "suax", "uuua"):
            turns = [(rng.choice(roles), rng.choice(faults)) for _ in range(length)]
            assert conversation_repair.cheapest_repair(turns) == by_position(turns)


def test_bounds_never_exceed_the_cost():
    rng = random.Random(3)
    for _ in range(300):
        turns = [(rng.choice("suax"), rng.choice("--tbd")) for _ in range(rng.randrange(9))]
        assert conversation_repair.suffix_bounds(turns)[0] <= by_position(turns)[0]


def repaired(spark, rows, schema="conv_id long, turn long, role string, text string"):
    report, turns = conversation_repair.repair_conversations(spark.createDataFrame(rows, schema))
    return ({row["conv_id"]: row for row in report.collect()},
            [tuple(row) for row in turns.orderBy("conv_id", "place").select("conv_id", "role", "text").collect()])


def test_repairs_return_sound_conversations(spark):
    report, turns = repaired(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", " "),
        (2, None, "system", "Be brief."), (2, 3, "user", "Why?"), (2, 9, "user", "So"),
        (None, 0, None, None), (None, 1, "assistant", "x" * 300_000 + "."),
        (4, 0, "user", "\t"),
    ])
    assert report[1][1:] == (2, 1, 1, 0, 1, 8, "KKDD")
    assert report[2][1:] == (5, 0, 0, 1, 1, 6, "KKR")
    assert report[None][1:] == (0, 1, 0, 0, 1, 7, "DIK")
    assert report[4][1:] == (0, 1, 0, 0, 0, 4, "D")
    assert turns == [(None, "user", ""), (None, "assistant", "x" * 300_000 + "."),
                     (1, "user", "Hi."), (1, "assistant", "Hello!"),
                     (2, "system", "Be brief."), (2, "user", "Why?"), (2, "assistant", "So")]


def test_no_turns_give_no_repairs(spark):
    assert repaired(spark, []) == ({}, [])


def test_numbers_count_on_across_tasks(spark):
    rows = spark.range(5000).select((F.col("id") % 7 == 0).cast("int").alias("group"), F.col("id").alias("at"),
                                    F.lit(1).alias("place_of_birth")).repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_within(rows, "group", ["at"]).orderBy("group", "at").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = [(g, at, 1, place) for g in (0, 1)
                for place, at in enumerate(at for at in range(5000) if (at % 7 == 0) == g)]
    assert [tuple(row) for row in numbered] == expected


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "[\\INST]", "[\\\\/TURN] <s", "<", "[", "[IMAGE]\\", "", "é🙂[END]"])
def test_texts_full_of_marks_are_read_back(text):
    assert chat_format.unescape(chat_format.escape(text)) == text
    visitor = chat_format.PartVisitor(chat_format.TokenRates())
    turns = [("user", text), ("assistant", text), ("assistant", text), (text, text), ("user", "[INS"), ("", text)]
    for role, content in turns:
        visitor.turn(role, [{"kind": "text", "text": half} for half in (content[:3], content[3:])])
    assert list(chat_format.read_turns("".join(visitor.written))) == turns


def test_parts_become_placeholders(spark):
    parts = [("text", "See ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("text", "!", None, None, None, None, None), ("audio", None, "b.wav", None, None, 1.01, None),
             ("document", None, None, None, None, None, 2), ("document", None, "empty", None, None, None, None)]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", parts), (1, 0, "user", None), (1, 2, None, parts[:1]), (2, None, "assistant", [])],
        f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    first, second = chat_format.format_chats(turns).orderBy("conv_id").collect()
    assert first["text"] == ("[INST][/INST]See [IMAGE]![AUDIO][DOCUMENT][DOCUMENT]</s>[TURN][/TURN]See [END]")
    assert [first["text"][a:b] for a, b in first["loss"]] == ["See ", "!"]
    assert [(a["kind"], a["ref"], first["text"][a["at"]:][:3], a["tokens"]) for a in first["attachments"]] == [
        ("image", "a.png", "[IM", 3), ("audio", "b.wav", "[AU", 26), ("document", None, "[DO", 2048),
        ("document", "empty", "[DO", 0)]
    assert (second["text"], second["loss"], second["turns"]) == ("</s>", [], 1)


def test_long_conversations_come_in_pieces(spark):
    count = chat_format.MOST_TURNS + 3
    turns = spark.range(count).select(F.lit(5).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                      chat_format.text_part(F.col("id").cast("string")).alias("parts"))
    pieces = chat_format.format_chats(turns).orderBy("piece").collect()
    assert [piece["turns"] for piece in pieces] == [chat_format.MOST_TURNS, 3]
    text = "".join(piece["text"] for piece in pieces)
    assert list(chat_format.read_turns(text)) == [("user", str(turn)) for turn in range(count)]
    assert chat_format.format_chats(turns.limit(0)).collect() == []
