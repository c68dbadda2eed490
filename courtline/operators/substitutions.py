"""Lineups from substitution texts, for games without rotation data.

Substitutions read ``SUB: <incoming> FOR <outgoing>``; the row's person is
the outgoing player, so the incoming player has to be found by name.  Names
are resolved within the game and team (then the team's season roster), and a
name matching several players stays unresolved rather than guessed.  Period
starters are inferred from who acted before entering, and successive lineups
are replayed from them as presence intervals per player.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import is_real_player, trim_space
from courtline.operators.normalize import latest_actions

SUB_PATTERN = r"(?s)^SUB: (.*?) FOR (.*)$"

# Play-by-play columns the substitution path reads; every function here takes
# the latest version of each action with these columns (see :func:`substitution_actions`).
SUBSTITUTION_COLUMNS = ("period", "teamId", "personId", "playerName", "description", "actionType")


def substitution_actions(playbyplay: DataFrame, partitions: int | None = None) -> DataFrame:
    """Latest version of every action with :data:`SUBSTITUTION_COLUMNS`, partitioned as by :func:`latest_actions`."""
    return latest_actions(playbyplay, SUBSTITUTION_COLUMNS, partitions=partitions)


def parse_substitutions(actions: DataFrame) -> DataFrame:
    """Incoming and outgoing names of each substitution, with the outgoing id."""
    subs = actions.where(F.col("actionType") == "Substitution")
    d = F.col("description")
    ok = d.rlike(SUB_PATTERN)
    return subs.select(
        "game_id",
        "action_id",
        "period",
        F.col("teamId").alias("team_id"),
        F.col("personId").alias("prev_id"),
        F.when(ok, trim_space(F.regexp_extract(d, SUB_PATTERN, 2))).alias("prev_name"),
        F.when(ok, trim_space(F.regexp_extract(d, SUB_PATTERN, 1))).alias("next_name"),
    )


def resolve_incoming_ids(subs: DataFrame, actions: DataFrame, rosters: DataFrame, seasons: DataFrame) -> DataFrame:
    """Player id of each substitution's incoming name, within the game and team.

    First the game's actions of that team (trimmed ``playerName``); only when
    no action matches, the team's roster of the game's season (roster name
    containing the incoming name).  Exactly one candidate resolves the name.
    ``actions`` is :func:`substitution_actions` output; ``seasons`` maps
    ``game_id`` to ``season``.
    """
    acts = actions.where(is_real_player(F.col("personId")))
    by_name = acts.groupBy(
        "game_id", F.col("teamId").alias("team_id"), trim_space(F.col("playerName")).alias("next_name")
    ).agg(F.count_distinct("personId").alias("_n_ev"), F.min("personId").alias("_ev_id"))
    s = subs.select("game_id", "action_id", "team_id", "next_name").join(
        by_name, ["game_id", "team_id", "next_name"], "left"
    )
    # Roster fallback only for names the game's actions do not know.
    unknown = s.where(F.col("_n_ev").isNull() & F.col("next_name").isNotNull()).join(seasons, "game_id")
    r = rosters.select(F.col("team_id").alias("_rt"), F.col("season").alias("_rs"), "PLAYER", "PLAYER_ID")
    cand = unknown.join(
        r,
        (F.col("team_id") == F.col("_rt")) & (F.col("season") == F.col("_rs")) & F.col("PLAYER").contains(F.col("next_name")),
    )
    roster_hits = cand.groupBy("game_id", "action_id").agg(
        F.count_distinct("PLAYER_ID").alias("_n_ro"), F.min("PLAYER_ID").alias("_ro_id")
    )
    j = s.join(roster_hits, ["game_id", "action_id"], "left")
    next_id = F.when(F.col("_n_ev") == 1, F.col("_ev_id")).when(F.col("_n_ev").isNull() & (F.col("_n_ro") == 1), F.col("_ro_id"))
    return j.select("game_id", "action_id", "team_id", "next_name", next_id.alias("next_id")).withColumn(
        "resolved", F.col("next_id").isNotNull()
    )


def substitution_name_sets(subs: DataFrame) -> DataFrame:
    """Per game and team: names that went both in and out, only out, and only in."""
    ins = subs.where(F.col("next_name").isNotNull()).select("game_id", "team_id", F.col("next_name").alias("name"), F.lit(True).alias("_in"), F.lit(False).alias("_out"))
    outs = subs.where(F.col("prev_name").isNotNull()).select("game_id", "team_id", F.col("prev_name").alias("name"), F.lit(False).alias("_in"), F.lit(True).alias("_out"))
    g = ins.unionByName(outs).groupBy("game_id", "team_id", "name").agg(F.max("_in").alias("_in"), F.max("_out").alias("_out"))
    kind = F.when(F.col("_in") & F.col("_out"), "both").when(F.col("_out"), "out_only").otherwise("in_only")
    return g.select("game_id", "team_id", "name", kind.alias("name_set"))


def period_starters(actions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Players who opened each period for each team: first seen acting, not entering.

    A player *appears* at an action where it is the acting player and
    *enters* at a substitution resolving to it; appearing counts first at
    the same action.  ``complete`` is true for exactly five starters.
    """
    acts = actions
    team_acts = acts.where(F.col("teamId").isNotNull() & (F.col("teamId") != 0)).select(
        "game_id", F.col("teamId").alias("team_id"), "period", "action_id", F.col("personId").alias("player_id")
    )
    appear = team_acts.select(
        "game_id", "team_id", "period", F.when(is_real_player(F.col("player_id")), F.col("player_id")).alias("player_id"),
        F.struct("action_id", F.lit(0).alias("kind")).alias("_at"),
    )
    periods = acts.select("game_id", "action_id", "period")
    enter = resolved.where(F.col("next_id").isNotNull()).join(periods, ["game_id", "action_id"]).select(
        "game_id", "team_id", "period", F.col("next_id").alias("player_id"), F.struct("action_id", F.lit(1).alias("kind")).alias("_at")
    )
    first = appear.unionByName(enter).groupBy("game_id", "team_id", "period", "player_id").agg(F.min("_at").alias("_first"))
    starters = F.sort_array(
        F.collect_list(F.when(F.col("player_id").isNotNull() & (F.col("_first.kind") == 0), F.col("player_id")))
    )
    g = first.groupBy("game_id", "team_id", "period").agg(starters.alias("starters"))
    return g.select("game_id", "team_id", "period", "starters", F.size("starters").alias("n_starters"), (F.size("starters") == 5).alias("complete"))


def lineups_from_subs(actions: DataFrame, subs: DataFrame, resolved: DataFrame, starters: DataFrame) -> DataFrame:
    """Successive lineups of each team and period, replayed from the period's starters.

    Step 0 is the starters; each substitution (in action order) removes the
    outgoing id and adds the resolved incoming id.  The substitutions of a
    team and period are gathered once, in order, and folded over the lineup.
    """
    keys = ["game_id", "team_id", "period"]
    incoming = resolved.select("game_id", "action_id", "next_id")
    change = F.struct("action_id", "prev_id", "next_id")
    changes = subs.join(incoming, ["game_id", "action_id"], "left").groupBy(*keys).agg(F.sort_array(F.collect_list(change)).alias("changes"))
    period_first = actions.groupBy("game_id", "period").agg(F.min("action_id").alias("first_action"))
    periods = starters.select(*keys, "starters").join(changes, keys, "left").join(period_first, ["game_id", "period"])

    def step(action, players, known):
        return F.struct(action.alias("from_action_id"), players.alias("players"), known.alias("known"))

    def replay(steps, change):
        last = F.element_at(steps, -1)
        left = F.filter(last["players"], lambda p: ~p.eqNullSafe(change["prev_id"]))
        players = F.when(change["next_id"].isNull(), left).otherwise(F.array_union(left, F.array(change["next_id"])))
        return F.concat(steps, F.array(step(change["action_id"], F.sort_array(players), last["known"] & change["next_id"].isNotNull())))

    opening = F.array(step(F.col("first_action"), F.sort_array("starters"), F.lit(True)))
    steps = F.aggregate(F.coalesce("changes", F.array().cast("array<struct<action_id:int,prev_id:bigint,next_id:bigint>>")), opening, replay)
    valid = (F.size("step.players") == 5) & F.col("step.known")
    return periods.select(*keys, F.posexplode(steps).alias("seq", "step")).select(*keys, "seq", "step.from_action_id", "step.players", valid.alias("valid"))


def roster_search(active_players: DataFrame, queries: DataFrame) -> DataFrame:
    """Active players whose last name contains ``surname`` and first name starts with ``initial``.

    ``queries`` holds (surname, initial) pairs, all answered at once.
    Matching is literal and case-sensitive.  To avoid comparing every query
    with every player, both sides are keyed by a short block of text: a
    query by its surname's first ``k = min(3, len)`` characters, a player by
    every substring of length 1 to 3 of its last name; the exact tests then
    run only within a block.
    """
    q = queries.select("surname", "initial").distinct()
    k = F.least(F.length("surname"), F.lit(3))
    qk = q.withColumn("_block", F.substring("surname", 1, 3)).withColumn("_k", k)
    ln = F.col("last_name")
    starts = F.sequence(F.lit(1), F.greatest(F.length(ln), F.lit(1)))
    subs = F.flatten(
        F.transform(starts, lambda i: F.array(F.lit(""), F.substring(ln, i, 1), F.substring(ln, i, 2), F.substring(ln, i, 3)))
    )
    p = active_players.select("id", "first_name", "last_name", "full_name", F.explode(F.array_distinct(subs)).alias("_block"))
    p = p.withColumn("_k", F.length("_block"))
    j = qk.join(p, ["_block", "_k"]).where(
        F.col("last_name").contains(F.col("surname")) & F.col("first_name").startswith(F.col("initial"))
    )
    return j.select("surname", "initial", "id", "full_name").distinct()


def action_kind(description: Column, steal_word: str = "steal", block_word: str = "block") -> Column:
    """'steal', 'block' or 'other', by the first of these words that the description holds, ignoring case."""
    steal = description.rlike(rf"(?i)\b{re.escape(steal_word)}\b")
    block = description.rlike(rf"(?i)\b{re.escape(block_word)}\b")
    return F.when(steal, "steal").when(block, "block").otherwise("other")


def steals_blocks(actions: DataFrame, steal_word: str = "steal", block_word: str = "block") -> DataFrame:
    """Actions with a blank type classified as 'steal', 'block' or 'other' from the description."""
    kind = action_kind(F.col("description"), steal_word, block_word)
    a = actions.where(F.col("actionType") == "")
    return a.select("game_id", "action_id", F.col("teamId").alias("team_id"), F.col("personId").alias("player_id"), kind.alias("kind"))
