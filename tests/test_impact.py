"""Player, pair and lineup models on built stints, against exact solves of their objectives."""

from itertools import combinations

import numpy as np
import pytest

from courtline.plans import impact
from courtline.operators.stats import PLAYER_SLOTS, lineup_aggregated_stats

RANDOM = np.random.default_rng(8)
SLOTS = ", ".join(f"{c} long" for c in PLAYER_SLOTS)


def five(team: int, size: int = 8) -> list[int]:
    return sorted(int(team * 100 + p) for p in RANDOM.choice(size, 5, replace=False))


def test_adjusted_plus_minus_is_the_exact_minimum(spark):
    pairs = [(2 * i, 2 * i + 1, five(1 + i % 3), five(4 + i % 2), int(RANDOM.integers(0, 12)), int(RANDOM.integers(0, 12)), float(RANDOM.integers(0, 9)) / 2) for i in range(200)]
    frame = spark.createDataFrame(pairs, "home_stint long, away_stint long, home_five array<long>, away_five array<long>, home_points long, away_points long, shots double")
    rows = {r.player_id: r for r in impact.player_adjusted_plus_minus(frame, penalty=50.0).collect()}
    used = [p for p in pairs if p[6] > 0]
    players = sorted({x for p in used for x in p[2] + p[3]})
    x = np.array([[1.0] + [(q in p[2]) - (q in p[3]) for q in players] for p in used], float)
    w = np.array([p[6] for p in used])
    y = np.array([100 * (p[4] - p[5]) / p[6] for p in used])
    exact = np.linalg.solve(x.T @ (w[:, None] * x) + 50 * np.diag([0] + [1] * len(players)), x.T @ (w * y))[1:]
    assert sorted(rows) == players and [rows[p].adjusted_rating for p in players] == pytest.approx(exact.tolist(), rel=1e-4, abs=1e-5)
    assert sum(r.adjusted_rating for r in rows.values()) == pytest.approx(0, abs=1e-6)
    assert {p: rows[p].shot_pairs for p in players} == {q: sum(p[6] for p in used if q in p[2] + p[3]) for q in players}


def test_lineup_weights_are_what_their_games_brought_beyond_expectation(spark):
    rows = []
    for game in range(60):
        for team in (1, 2):
            result = None if game == 0 else "W" if (game + team) % 2 else "L"
            rows += [(game, team, f"l{i}", result, int(RANDOM.integers(0, 900))) for i in RANDOM.choice(12, 4, replace=False)]
    rows.append((99, 1, "idle", "W", 0))
    frame = spark.createDataFrame(rows, "game_id int, team_id long, lineup_hash string, game_result string, minutes_played_in_game long")
    found = impact.lineup_win_weights(frame).collect()
    assert [r.rank for r in sorted(found, key=lambda r: -r.weight)] == list(range(1, len(found) + 1))
    games = {k: [r for r in rows if r[:2] == k] for k in {r[:2] for r in rows if r[3]}}
    share = {k: {(r[2], r[1]): r[4] / sum(x[4] for x in g) for r in g} for k, g in games.items() if sum(x[4] for x in g)}
    won = {k: float(games[k][0][3] == "W") for k in share}
    weight = {(r.lineup_hash, r.team_id): r.weight for r in found}
    assert set(weight) == {f for s in share.values() for f in s}
    base = 0.0
    for _ in range(50):
        p = {k: 1 / (1 + np.exp(-base - sum(x * weight[f] for f, x in s.items()))) for k, s in share.items()}
        base += sum(won[k] - p[k] for k in p) / sum(q * (1 - q) for q in p.values())
    for r in found:
        mine = [k for k, s in share.items() if (r.lineup_hash, r.team_id) in s]
        assert r.weight == pytest.approx(sum(share[k][r.lineup_hash, r.team_id] * (won[k] - p[k]) for k in mine), abs=1e-5)
        assert (r.games, r.wins) == (len(mine), sum(won[k] for k in mine))
    assert impact.lineup_win_weights(frame.where("game_result = 'W'")).count() == 0


def test_untried_lineups(spark):
    stints = []
    for i in range(90):
        team = 1 + i % 2
        p = five(team, 9 if team == 1 else 7)
        stints.append((i, team, "-".join(map(str, p)), *RANDOM.permutation(p).tolist(), int(RANDOM.integers(5, 400)), int(RANDOM.integers(-9, 9)), int(RANDOM.integers(0, 12))))
    frame = spark.createDataFrame(stints, f"stint_id long, team_id long, lineup_hash string, {SLOTS}, duration_secs int, plus_minus long, possessions long")
    roster = [(t, "2024-25", t * 100 + p) for t in (1, 2) for p in range(7)] + [(1, "2024-25", 100), (1, "2023-24", 108), (2, "2024-25", 999)]
    rosters = spark.createDataFrame(roster, "team_id long, season string, PLAYER_ID long")
    got = {(r.team_id, r.lineup_hash): r for r in impact.untried_lineups(frame, rosters, penalty=100.0).collect()}

    def parts(p):
        return [*p, *combinations(p, 2)]

    rows = [(s[1], sorted(s[3:8]), s[8], s[9], s[10]) for s in stints]
    used = [r for r in rows if r[4] > 0]
    names = sorted({f for r in used for f in parts(r[1])}, key=repr)
    x = np.array([[1.0] + [f in parts(r[1]) for f in names] for r in used], float)
    w, y = np.array([float(r[4]) for r in used]), np.array([100 * r[3] / r[4] for r in used])
    c, *b = np.linalg.solve(x.T @ (w[:, None] * x) + 100 * np.diag([0] + [1] * len(names)), x.T @ (w * y))
    value = dict(zip(names, b))
    expected = {}
    for team in (1, 2):
        together = {q: sum(r[2] for r in rows if r[0] == team and set(q) <= set(r[1])) for q in combinations(sorted({r[2] for r in roster if r[0] == team and r[1] == "2024-25"}), 2)}
        met = {q for q in together if any(r[0] == team and set(q) <= set(r[1]) for r in rows)}
        for p in combinations(sorted({r[2] for r in roster if r[0] == team and r[1] == "2024-25"}), 5):
            if set(combinations(p, 2)) <= met and not any(r[0] == team and r[1] == list(p) for r in rows):
                expected[team, "-".join(map(str, p))] = (c + sum(value.get(f, 0) for f in parts(p)), min(together[q] for q in combinations(p, 2)))
    assert expected and set(got) == set(expected)
    for k, (rating, seconds) in expected.items():
        assert got[k].predicted_rating == pytest.approx(rating, rel=1e-4, abs=1e-4) and got[k].least_shared_seconds == seconds
    assert impact.untried_lineups(frame.limit(0), rosters).count() == 0


def test_report_changes_tell_corrections_from_new_games(spark):
    schema = f"stint_id long, game_id int, team_id long, lineup_hash string, {SLOTS}, duration_secs int, points_scored long, points_allowed long, plus_minus long, possessions long"
    row = lambda stint, game, name, made, against: (stint, game, 7, name, 1, 2, 3, 4, 5, 60, made, against, made - against, 3)
    before = spark.createDataFrame([row(1, 1, "same", 4, 2), row(2, 1, "moved", 4, 2), row(3, 1, "gone", 1, 0)], schema)
    after = spark.createDataFrame([row(1, 1, "same", 4, 2), row(2, 1, "moved", 5, 2), row(4, 2, "moved", 0, 6), row(5, 2, "new", 2, 0)], schema)
    found = {r.lineup_hash: r for r in impact.report_changes(before, after, lineup_aggregated_stats).collect()}
    facts = {k: (r.change, r.old_total_plus_minus, r.new_total_plus_minus, r.corrected_plus_minus, r.old_games_played, r.new_games_played) for k, r in found.items()}
    assert facts == {"moved": ("changed", 2, -3, 1, 1, 2), "gone": ("removed", 1, None, -1, 1, None), "new": ("added", None, 2, 0, None, 1)}
