"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from driftwood.llm.dialogue import cheapest_edits, repair_conversations, repaired_lines

SOUND = re.compile(r"(s?(ua)+)?")


def searched(turns):
    """Cheapest edits by trying them all, cheapest first and then in ASCII order."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if (at, roles) in seen or cost > 3 * len(turns):
            continue
        seen.add((at, roles))
        if len(roles) < len(turns) + 4:
            for role in "ua":
                heapq.heappush(heap, (cost + 2, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))
            if fault not in "bd":
                worse = cost + (fault == "t")
                heapq.heappush(heap, (worse, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (worse + 2, edits + "R", at + 1, roles + role))


def test_edits_equal_a_search_over_all():
    chance = random.Random(5)
    for _ in range(400):
        turns = [(chance.choice("suax "), chance.choice("----bdt")) for _ in range(chance.randrange(6))]
        assert cheapest_edits(turns) == searched(turns), turns


def test_long_conversations_need_few_checkpoints_and_stay_cheap():
    turns = [("u", "-"), ("a", "-")] * 5000
    assert cheapest_edits(turns) == (0, "K" * 10000)
    assert cheapest_edits(turns[1:]) == (2, "I" + "K" * 9999)


def repaired(spark, rows, expected=None):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    return {r["conv_id"]: r for r in repair_conversations(frame, expected).collect()}


def test_faults_and_text(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 3, "user", "Well.\n"), (1, 3, "user", "Well.\n"),
        (1, 4, "assistant", "cut o"), (2, None, None, None), (2, 5, "user", ""), (3, 7, "assistant", "é. \t"), (None, 1, "user", "a."),
    ]
    found = repaired(spark, [(*r, "x") for r in rows], spark.createDataFrame([(9,), (9,), (1,)], "conv_id long"))
    assert set(found) == {1, 9}
    found |= repaired(spark, [(*r, "x") for r in rows])
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (1, 0, 1, 1, 2)
    assert (one["cost"], one["audit"]) == (6, "KKIKDK")
    text = "system:Be brief.\nuser:Hi?\nassistant:\nuser:Well.\n\nassistant:cut o"
    assert one["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (found[2]["blank"], found[2]["audit"], found[2]["gaps"], found[2]["cost"]) == (2, "DD", 0, 6)
    assert (found[3]["truncated"], found[3]["audit"]) == (0, "IK")
    assert found[None]["audit"] == "KI"


def test_conversations_without_turns(spark):
    found = repaired(spark, [], spark.createDataFrame([(9,)], "conv_id long"))[9]
    assert (found["cost"], found["audit"], found["repaired_sha256"]) == (0, "", hashlib.sha256().hexdigest())
    assert repaired(spark, []) == {}


def test_lines():
    turns = [{"role": "assistant", "text": "b"}, {"role": "user", "text": "c"}]
    assert list(repaired_lines("RD", iter(turns))) == ["user:b"]
