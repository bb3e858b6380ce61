"""Player effects, winning groups and misspelt names against direct solutions on small invented seasons."""

from __future__ import annotations

import random
from itertools import chain, combinations, product

import numpy as np
import pytest

from pitchside.plans import lineups, rivals
from pitchside.schemas import MATCH_MINUTES, MATCHES

GUEST = 100


@pytest.fixture(scope="module")
def season(spark):
    """Two teams of eight, one player in both, a guest in most matches; some scores, ids and minutes are missing."""
    draw = random.Random(8)
    matches, minutes = [], []
    for match in range(60):
        team = draw.choice([1, 2, None])
        matches.append((match, team, None, draw.choice([None, 0, 1, 2, 3, 4]), draw.choice([0, 1]), None))
        squad = draw.sample(range(1, 9) if team == 1 else range(8, 16), 5) + [GUEST] * (draw.random() < 0.8)
        minutes += [(p, match, draw.choice([62, 31, 31, 0, None])) for p in squad for _ in range(draw.randint(1, 3))]
    minutes += [(None, 1, 62), (3, None, 62), (3, 999, 62)]
    tables = spark.createDataFrame(minutes, MATCH_MINUTES), spark.createDataFrame(matches, MATCHES)
    return minutes, matches, *tables


@pytest.mark.parametrize("block", [lineups.BLOCK_PLAYERS, 3])
def test_player_effects_solve_the_equations(season, monkeypatch, block):
    monkeypatch.setattr(lineups, "BLOCK_PLAYERS", block)
    minutes, matches, *tables = season
    score = {m[0]: m[3] - m[4] for m in matches if m[3] is not None}
    seen = {(p, m): 0 for p, m, _ in minutes if p is not None and m in score}
    for p, m, n in minutes:
        if (p, m) in seen:
            seen[p, m] += n or 0
    players, counted = sorted({p for p, _ in seen}), sorted({m for _, m in seen})
    shares = np.array([[min(1, seen.get((p, m), 0) / 62) for p in players] + [1] for m in counted])
    penalty = np.diag([10.0] * len(players) + [0.0])
    effects = np.linalg.solve(shares.T @ shares + penalty, shares.T @ [score[m] for m in counted])
    found = sorted(lineups.player_goal_effect(*tables, save=lambda df: df.checkpoint()).collect())
    assert [r.player_id for r in found] == players
    assert [r.matches for r in found] == [sum(q == p for q, _ in seen) for p in players]
    assert np.allclose([r.effect for r in found], effects[:-1], rtol=1e-6)


def test_players_of_one_team_only_need_no_common_solution(spark):
    """Two invented teams without a player in common: no table is written for any step."""
    matches = spark.createDataFrame([(m, m % 2, None, m % 5, m % 3, None) for m in range(12)], MATCHES)
    minutes = spark.createDataFrame([(m % 2 * 10 + (m + k) % 4, m, 20 + 10 * k) for m in range(12) for k in range(3)], MATCH_MINUTES)
    saved = []
    found = lineups.player_goal_effect(minutes, matches, save=lambda df: saved.append(df) or df.localCheckpoint()).collect()
    assert len(found) == 8 and all(r.effect for r in found)
    assert len(saved) == 5


def test_no_scored_match_gives_no_effect(season):
    assert lineups.player_goal_effect(season[2], season[3].limit(0), save=lambda df: df.checkpoint()).collect() == []


def test_winning_groups_equal_enumeration(season):
    minutes, matches, *tables = season
    squads = {m[0]: frozenset(p for p, n, _ in minutes if n == m[0] and p is not None) for m in matches}
    won = {m[0] for m in matches if m[3] is not None and m[3] > m[4]}
    people = sorted(set(chain.from_iterable(squads.values())))
    wins = {}
    for size in range(1, 7):
        for group in combinations(people, size):
            shared = {m for m in won if squads[m] >= set(group)}
            if len(shared) >= 4:
                wins[group] = shared
    expected = {
        (group, len(shared), sum(squad >= set(group) for squad in squads.values()))
        for group, shared in wins.items()
        if len(group) >= 3 and not any(set(group) < set(other) and shared == more for other, more in wins.items())
    }
    found = lineups.winning_player_groups(*tables, least_wins=4).collect()
    assert len(found) == len(expected) > 5
    assert {(tuple(r.players), r.wins, r.matches) for r in found} == expected


def _one_error(a: str, b: str) -> bool:
    letters = "abé\U0001f600 "
    edits = [a[:i] + a[i + 1 :] for i in range(len(a))]
    edits += [a[:i] + c + a[i + n :] for i in range(len(a) + 1) for c in letters for n in (0, 1)]
    edits += [a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)]
    return b in edits


def test_single_errors_equal_trying_all_edits(spark):
    names = ["".join(letters) for size in range(4) for letters in product("abé\U0001f600", repeat=size)][:60] + ["ab ab", "ba ab", "ab abb"]
    found = [frozenset(r) for r in rivals.single_error_pairs(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {frozenset(p) for p in combinations(names, 2) if _one_error(*p)}
