"""Conversation repair against a search of all edits."""

import heapq
import random
import re


from lablake.llm import conversation_repair as repair


def all_edits(turns):
    """The least (cost, audit) over all repairs, by trying edits in order of cost."""
    heap = [(0, "", 0, "")]
    best = None
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit)) if best else (cost, audit)
        steps = [(2, "I", 0, r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            steps.append((3, "D", 1, ""))
            if turn.fault not in ("blank", "duplicate"):
                steps += [(turn.fault == "truncated", "K", 1, turn.role[:1])]
                steps += [(2 + (turn.fault == "truncated"), "R", 1, r) for r in "ua"]
        for price, edit, taken, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + edit, at + taken, roles + role))
    return best


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(3)
    for _ in range(400):
        # Made-up turns with faults of every kind.
        turns = repair.judged([(rng.choice(["user", "assistant", "system", "tool", " "]), rng.choice(["A.", "B?", " ", "c", "D!"]))
                               for _ in range(rng.randint(0, 5))])
        assert repair.cheapest_edits(turns) == all_edits(turns), turns


def test_audits_compare_like_their_strings(monkeypatch):
    rng = random.Random(5)

    def audit(text, rest=None):
        for edit in reversed(text):
            rest = repair.Audit(edit, rest)
        return rest

    shared = audit("KD" * 20)
    texts = ["".join(rng.choices("DK", k=rng.randint(0, 6))) for _ in range(60)]
    for rest in (None, shared):
        for a, b in zip(texts, reversed(texts)):
            whole = lambda t: t + (rest.edits() if rest else "")
            assert repair.precedes(audit(a, rest), audit(b, rest)) == (whole(a) < whole(b))
    # Hashes that always collide don't change the order.
    monkeypatch.setattr(repair, "ord", lambda edit: 1, raising=False)
    for a, b in zip(texts, reversed(texts)):
        assert repair.precedes(audit(a), audit(b)) == (a < b)


def test_odd_conversations(spark):
    # Made-up turns: a gap, a repeated row, a null turn and text, a row without role, and extra columns.
    rows = [(1, 1, "user", "Hi?", 0), (1, 4, "assistant", "Yes.", 0), (1, 4, "assistant", "Yes.", 0), (2, None, "user", None, 0),
            (3, None, None, None, 0), (None, 1, "assistant", "well", 0), (4, 1, "system", "Be kind.", 0), (4, 2, "user", "x" * 100_000 + ".", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(turns).collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 3, "KKD", "user:Hi?\nassistant:Yes."), 2: (0, 1, 0, 0, 0, 3, "D", ""), 3: (0, 0, 0, 0, 0, 0, "", ""),
        None: (0, 0, 0, 1, 0, 3, "D", ""), 4: (0, 0, 0, 0, 0, 2, "KKI", "system:Be kind.\nuser:" + "x" * 100_000 + ".\nassistant:")}
    assert repair.repair_conversations(turns.limit(0)).count() == 0



def test_long_conversation():
    length = 3000
    turns = [(i, "user", f"{i}.") for i in range(length)]
    found = repair.repair(turns)
    assert found["cost"] == length and set(found["audit"]) == {"K", "R"} and found["illegal"] == length - 1
