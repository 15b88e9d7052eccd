"""Repair of conversation turns, against all edits tried one by one."""

import hashlib
import random
import re

import pytest

from shelfwatch.llm.turn_repair import _symbol, cheapest_edits, repair_digests, repair_turns

SOUND = re.compile(r"(s?(ua)+)?")


def _all_edits(turns, roles="", cost=0, edits="", inserted=0):
    """Every list of edits with at most two insertions in a row."""
    if not turns:
        if SOUND.fullmatch(roles):
            yield cost, edits
    else:
        (initial, fault), *rest = turns
        yield from _all_edits(rest, roles, cost + 3, edits + "D")
        if fault in ("", "truncated"):
            extra = fault == "truncated"
            yield from _all_edits(rest, roles + (initial or "x"), cost + extra, edits + "K")
            for role in "ua":
                yield from _all_edits(rest, roles + role, cost + 2 + extra, edits + "R")
    if inserted < 2:
        for role in "ua":
            yield from _all_edits(turns, roles + role, cost + 2, edits + "I", inserted + 1)


def test_cheapest_edits_equal_all_edits_tried():
    draw = random.Random(5)
    turns = [
        [(draw.choice("suat"), draw.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(length)]
        for length in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 4, 4, 4, 4, 4, 4)
    ]
    found = cheapest_edits([bytes(_symbol(*turn) for turn in conversation) for conversation in turns])
    assert found == [min(_all_edits(conversation)) for conversation in turns]


def test_shared_rules_do_not_change_results():
    draw = random.Random(6)
    sequences = [bytes(_symbol(draw.choice("suat"), draw.choice(["", "truncated", "blank"])) for _ in range(n % 40)) for n in range(300)]
    together = cheapest_edits(sequences)
    assert together == [cheapest_edits([sequence])[0] for sequence in sequences]


@pytest.fixture
def chats(spark):
    def build(rows):
        return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")

    return build


def test_repaired_turns_and_digest(chats):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "Hello.", "x"),
        (1, 1, "assistant", "Hi!", "x"),
        (1, 1, "assistant", "Hi!", "x"),
        (1, 4, "user", "Why", "x"),
        (2, None, None, None, None),
        (None, 0, "tool", "ran.", None),
        (3, 0, "assistant", "One.", None),
        (3, 1, "assistant", " \n", None),
    ]
    repaired = repair_turns(chats(rows))
    found = {row.conv_id: row for row in repair_digests(repaired).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (6, "KKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi!").hexdigest()
    assert (found[2].cost, found[2].audit, found[2].blank) == (3, "D", 1)
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (found[None].cost, found[None].audit) == (3, "D")
    assert (found[3].cost, found[3].audit, found[3].illegal) == (5, "IKD", 1)
    turns = [(r.role, r.text, r.edit) for r in repaired.where("conv_id = 3 and place > 0").orderBy("place").collect()]
    assert turns == [("user", "", "I"), ("assistant", "One.", "K")]


def test_long_conversation_and_empty_table(chats):
    rows = [(1, n, ("user", "assistant")[n % 2], f"Turn {n}.", "x") for n in range(20000)]
    (row,) = repair_digests(repair_turns(chats(rows))).collect()
    assert row.cost == 0 and row.audit == "K" * 20000
    assert repair_digests(repair_turns(chats([]))).collect() == []
