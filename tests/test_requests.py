"""Settings requests checked against a plain sequential simulation."""

import datetime as dt
import random
from hearthbook.operators.links import linked_names
from tests.builders import D, DAY, T, table

NOW = T("2024-05-01 10:00:00")


def request_rows(rows):
    """(request_id, user, target, action, kind, name, new_name, account_type, amount, start, end, target_date)"""
    return [(rid, user, NOW, target, action, kind, name, new_name, acc_type, D(amount) if amount is not None else None,
             DAY(start), DAY(end), DAY(tdate))
            for rid, user, target, action, kind, name, new_name, acc_type, amount, start, end, tdate in rows]


def simulate_members(start: dict, in_use: set, reqs: list) -> tuple[dict, dict]:
    """Brute force: apply member requests one at a time."""
    state = {k: list(v) for k, v in start.items()}
    outcome = {}
    for rid, user, action, name in sorted(reqs):
        names = state.setdefault(user, [])
        if name is None or name == "":
            outcome[rid] = "empty_name"
        elif action == "add":
            if name in names:
                outcome[rid] = "exists"
            else:
                names.append(name)
                outcome[rid] = None
        elif action == "delete":
            if (user, name) in in_use:
                outcome[rid] = "in_use"
            elif name not in names:
                outcome[rid] = "unknown"
            else:
                names.remove(name)
                outcome[rid] = None
        else:
            outcome[rid] = "bad_action"
    return outcome, {u: sorted(v) for u, v in state.items()}


def simulate_categories(start: dict, in_use: set, reqs: list) -> dict:
    """Brute force: apply category requests one at a time."""
    lists = {k: list(v) for k, v in start.items()}
    outcome = {}
    for rid, user, action, kind, name in sorted(reqs, key=lambda r: r[0]):
        if kind not in ("Ingreso", "Gasto"):
            outcome[rid] = "bad_kind"
        elif name is None or name == "":
            outcome[rid] = "empty_name"
        elif action == "add":
            names = lists.setdefault((user, kind), [])
            if name in names:
                outcome[rid] = "exists"
            else:
                names.append(name)
                outcome[rid] = None
        elif action == "delete":
            names = lists.setdefault((user, kind), [])
            if (user, name) in in_use:
                outcome[rid] = "in_use"
            elif name not in names:
                outcome[rid] = "unknown"
            else:
                names.remove(name)
                outcome[rid] = None
        else:
            outcome[rid] = "bad_action"
    return outcome


def simulate_goals(start: list, in_use: set, reqs: list) -> tuple[dict, list]:
    """Brute force: apply goal requests one at a time on one household's rows."""
    rows = [list(r) for r in start]
    outcome = {}
    for rid, action, name, new_name, amount, tdate in sorted(reqs, key=lambda r: r[0]):
        if name is None or name == "":
            outcome[rid] = "empty_name"
        elif action == "add":
            if amount is None or amount < 1:
                outcome[rid] = "bad_amount"
            else:
                rows.append([name, D(amount), tdate or dt.date(2025, 5, 1)])
                outcome[rid] = None
        elif action == "edit":
            mine = [r for r in rows if r[0] == name]
            if not mine:
                outcome[rid] = "unknown"
            elif amount is not None and amount < 0.01:
                outcome[rid] = "bad_amount"
            else:
                for r in mine:
                    r[0] = new_name or r[0]
                    r[1] = D(amount) if amount is not None else r[1]
                    r[2] = tdate or r[2]
                outcome[rid] = None
        elif action == "delete":
            if name in in_use:
                outcome[rid] = "in_use"
            else:
                rows = [r for r in rows if r[0] != name]
                outcome[rid] = None
        else:
            outcome[rid] = "bad_action"
    return outcome, sorted(((r[0], r[1], r[2]) for r in rows), key=repr)


def test_linked_names_follow_chains_per_household(spark):
    rnd = random.Random(3)
    chain = [("u1", f"n{i:02}", f"n{i + 1:02}") for i in range(25)]
    pairs = [("u2", *rnd.sample([f"n{i:02}" for i in range(40)], 2)) for _ in range(25)]
    links = chain + pairs + pairs[:3] + [("u3", "b", "a")]
    expected = {(u, n): n for u, *ab in links for n in ab}
    for _ in links:
        for u, a, b in links:
            expected[u, a] = expected[u, b] = min(expected[u, a], expected[u, b])
    got = linked_names(spark.createDataFrame(rnd.sample(links, len(links)), "user_id string, a string, b string")).collect()
    assert len(got) == len(expected)
    assert {(r.user_id, r.name): r["head"] for r in got} == expected
    assert linked_names(spark.createDataFrame([], "user_id string, a string, b string")).count() == 0
