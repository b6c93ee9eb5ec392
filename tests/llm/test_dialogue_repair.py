"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import random
from functools import lru_cache

from patronlens.llm import dialogue_repair as repair

# Where a sound conversation can be after each role: start, after system, after user, after assistant.
NEXT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant", ("assistant", "u"): "user"}


def plain(roles, faults):
    """Best (cost, audit) over every path through the grammar, with at most three insertions in a row."""
    @lru_cache(None)
    def best(i, state, inserted):
        found = [(0, "")] if i == len(roles) and state in ("start", "assistant") else []

        def add(cost, letter, rest):
            if rest:
                found.append((cost + rest[0], letter + rest[1]))

        for role in "sua":
            to = NEXT.get((state, role))
            if to and role != "s" and inserted < 3:
                add(5, "I", best(i, to, inserted + 1))
            if to and i < len(roles) and faults[i] != "2":
                broken = 5 * (faults[i] == "1")
                if roles[i] == role:
                    add(broken, "K", best(i + 1, to, 0))
                elif role != "s":
                    add(broken + 1, "R", best(i + 1, to, 0))
        if i < len(roles):
            add(2, "D", best(i + 1, state, 0))
        return min(found) if found else None
    for i in range(len(roles), 0, -1):  # from the end, so that the recursion stays flat
        for state in ("start", "system", "user", "assistant"):
            best(i, state, 0)
    return best(0, "start", 0)


def test_edits_equal_exhaustive_search():
    draw = random.Random(4)
    for k in range(3000):
        n = draw.randrange(9) if k % 100 else 40
        roles = "".join(draw.choice("suaua-") for _ in range(n))
        faults = "".join(draw.choice("0000012") for _ in range(n))
        assert repair.cheapest_edits(roles, faults) == plain(roles, faults), (roles, faults)


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "So then"),
            (2, None, None, "Who?"), (2, 3, "assistant", " \n"), (2, 3, "assistant", "Me!"),
            (3, None, "user", None), (None, 1, "user", "Lost."),
            (4, 1, "user", "A?"), (4, 2, "user", "B?"), (4, 3, "assistant", "C.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as position", "'x' as fault")
    found = repair.judged(turns)
    audits = repair.audits(found)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 1, 0, 0, 2, 3, "RDK"), 3: (0, 1, 0, 0, 0, 2, "D"),
                   4: (0, 0, 0, 0, 1, 2, "DKK")}
    mended = [tuple(r) for r in repair.repaired(found, audits).orderBy("conv_id", "place").collect()]
    assert mended == [(1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (2, 1, "user", "Who?"), (2, 2, "assistant", "Me!"),
                      (4, 1, "user", "B?"), (4, 2, "assistant", "C.")]
    assert repair.audits(repair.judged(turns.limit(0))).count() == 0


def test_inserted_turns_are_empty(spark):
    rows = [(1, i, role, f"{i}.") for i, role in enumerate(["system", "assistant"])]
    found = repair.judged(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    audits = repair.audits(found)
    assert (audits.first().cost, audits.first().audit) == (1, "RK")
    forced = audits.replace("RK", "KIK", "audit")
    assert [tuple(r)[1:] for r in repair.repaired(found, forced).orderBy("place").collect()] == [
        (1, "system", "0."), (2, "user", ""), (3, "assistant", "1.")]


def test_long_conversation():
    draw = random.Random(5)
    roles = "".join(("ua"[i % 2] if draw.random() < 0.9 else "u") for i in range(400))
    faults = "".join(draw.choices("012", [17, 1, 2], k=400))
    assert repair.cheapest_edits(roles, faults) == plain(roles, faults)
