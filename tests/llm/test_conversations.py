import random
import re
from itertools import product

from ledgerspark.llm import conversations
from ledgerspark.llm.conversations import lightest_derivations, repair_conversations, repaired_turns, summarize_repairs


def every_repair(turns):
    """The least (cost, edits) over all edits with up to two inserted turns at each place."""
    found = []
    inserts = ["", "u", "a", "ua", "au"]
    for gaps in product(inserts, repeat=len(turns) + 1):
        for edits in product("KuaD", repeat=len(turns)):
            roles, audit, cost = gaps[0], "I" * len(gaps[0]), 2 * len(gaps[0])
            for (initial, fault), edit, gap in zip(turns, edits, gaps[1:], strict=True):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                roles += {"K": initial, "D": ""}.get(edit, edit) + gap
                audit += (edit if edit in "KD" else "R") + "I" * len(gap)
                cost += {"K": 0, "D": 3}.get(edit, 2) + (edit != "D" and fault == "truncated") + 2 * len(gap)
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(8)
    for _ in range(60):
        turns = [(rng.choice("suuaax"), rng.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(4))]
        [found] = lightest_derivations({"": (0, "")}, turns, end=True).values()
        assert found == every_repair(turns)


def test_long_conversations_are_repaired_in_parts(monkeypatch):
    # chat turns made up for the test
    rng = random.Random(9)
    turns = [(i, rng.choice(["user", "assistant", "system"]), f"text {rng.randrange(300)}" + rng.choice([".", "", "?"])) for i in range(500)]
    whole, cost = [], []
    for at_once in (7, 10_000):
        monkeypatch.setattr(conversations, "TURNS_AT_ONCE", at_once)
        whole.append(list(repaired_turns(turns)))
    assert whole[0] == whole[1] and [r[2] for r in whole[0] if r[0] != "I"] == list(range(500))
    roles = "".join(r[4][0] for r in whole[0] if r[4])
    assert re.fullmatch("(s?(ua)+)?", roles)


def test_summary_of_odd_conversations(spark):
    # chat turns made up for the test
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Hello!"), (2, None, None, "x"), (2, 1, "user", None), (2, 1, "user", None), (3, 5, "assistant", "Well")]
    rows += [(4, 0, "system", "Be kind."), (4, 1, "user", "Why?"), (4, 2, "user", "Why?"), (4, 3, "assistant", "So. \n")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    repaired = repair_conversations(turns)
    assert repaired.where("edit != 'D' and conversation = 4").select("role").rdd.flatMap(list).collect() == ["system", "user", "assistant"]
    got = {r.conversation: r[1:8] for r in summarize_repairs(repaired).collect()}
    assert got == {
        1: (2, 0, 0, 0, 0, 0, "KK"),
        2: (0, 2, 0, 1, 2, 9, "DDD"),
        3: (0, 0, 0, 1, 0, 3, "D"),
        4: (0, 0, 1, 0, 1, 3, "KKDK"),
    }
    assert summarize_repairs(repair_conversations(turns.limit(0))).count() == 0
