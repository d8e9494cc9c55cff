"""Repaired conversations, compared with a search through whole histories; all turns are made up."""

import hashlib
import random

from feedcraft.llm import repair as R

TURNS = "conv_id long, turn long, role string, text string, fault string"
FOLLOWS = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(rows):
    """Cost, initials and turns of the best repair; every state keeps its whole history."""
    def with_inserts(ways):
        ways = dict(ways)
        for _ in range(3):
            for state, (cost, audit, turns) in list(ways.items()):
                role = FOLLOWS[state]
                offer(ways, role[0], (cost + 3, audit + "I", [*turns, (role, "")]))
        return ways

    def offer(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    ways = {"": (0, "", [])}
    for role, text, fault in rows:
        new = {}
        for state, (cost, audit, turns) in with_inserts(ways).items():
            offer(new, state, (cost + 4, audit + "D", turns))
            if fault not in ("blank", "duplicate"):
                more, due = 3 * (fault == "truncated"), FOLLOWS[state]
                offer(new, due[0], (cost + 3 + more, audit + "R", [*turns, (due, text)]))
                if role[:1] == due[0] or role[:1] == "s" and not state:
                    offer(new, role[0], (cost + more, audit + "K", [*turns, (role, text)]))
        ways = new
    return min((way for state, way in with_inserts(ways).items() if state in ("", "a")), key=lambda way: way[:2])


def made_up(rng, size):
    roles, faults = ["system", "user", "assistant", "", "tool"], ["", "", "", "truncated", "blank", "duplicate"]
    return [(rng.choice(roles), f"t{i}", rng.choice(faults)) for i in range(size)]


def edited(rows):
    return list(R.repair(R.Row(i, *row) for i, row in enumerate(rows)))


def test_repairs_are_the_cheapest_and_least():
    rng = random.Random(1)
    for _ in range(4000):
        rows = made_up(rng, rng.randrange(12))
        edits = edited(rows)
        turns = [(e.role, e.text) for e in edits if e.edit != "delete"]
        assert (sum(e.cost for e in edits), "".join(e.edit[0].upper() for e in edits), turns) == cheapest(rows)


def test_edits_go_out_while_rows_still_come():
    rng, taken, widest = random.Random(2), 0, 0

    def rows():
        nonlocal taken
        for i, row in enumerate(made_up(rng, 50_000)):
            taken = i
            yield R.Row(i, *row)

    for edit in R.repair(rows()):
        if edit.row:
            widest = max(widest, taken - edit.row.turn)
    assert widest < 200


def test_faults_and_digests_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes", None), (1, 1, "assistant", "Yes", None), (1, 4, "user", "Hi.", ""),
        (2, None, None, "No role.", ""), (2, None, "user", None, ""), (None, 3, "user", "Lost! \n", ""), (3, 7, "user", " \x0b", ""),
    ]
    got = {r.conv_id: tuple(r)[1:] for r in R.audited(*[spark.createDataFrame(rows + more, TURNS) for more in ([], [(9, 1, "user", "", "")])]).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (2, 0, 2, 1, 1, 11, "KKDD", sha("user:Hi.\nassistant:Yes")),
        2: (0, 1, 0, 0, 1, 8, "DD", sha("")),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:Lost! \n\nassistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert R.repair_audit(spark.createDataFrame([], TURNS)).count() == 0
