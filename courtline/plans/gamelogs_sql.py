"""Reference SQL (DuckDB dialect) for the logs of :mod:`courtline.plans.gamelogs`."""

from __future__ import annotations

from courtline.plans.lineup_sql import LINEUP_CHAIN

_COUNTS = {
    "fgm": "actionType = 'Made Shot'",
    "fga": "actionType in ('Made Shot', 'Missed Shot')",
    "fg3m": "actionType = 'Made Shot' and shotValue = 3",
    "fg3a": "actionType in ('Made Shot', 'Missed Shot') and shotValue = 3",
    "ftm": "actionType = 'Free Throw' and shotResult = 'Made'",
    "fta": "actionType = 'Free Throw'",
    "rebounds": "actionType = 'Rebound'",
    "steals": r"actionType = '' and regexp_matches(description, '(?i)\bsteal\b')",
    "blocks": r"actionType = '' and regexp_matches(description, '(?i)\bblock\b') and not regexp_matches(description, '(?i)\bsteal\b')",
    "turnovers": "actionType = 'Turnover'",
    "fouls": "actionType = 'Foul'",
}

# Time on court by elementary pieces: cut at every edge and keep the pieces that some spell covers.
PLAYER_BOX_SCORES_SQL = LINEUP_CHAIN + f""",
shifts as (
    select cast(GAME_ID as int) as game_id, TEAM_ID as team_id, PERSON_ID as player_id, IN_TIME_REAL as s, OUT_TIME_REAL as e from rotations
),
shift_cuts as (select distinct game_id, team_id, player_id, unnest([s, e]) as t from shifts where e is not null),
shift_pieces as (select *, lead(t) over (partition by game_id, team_id, player_id order by t) as u from shift_cuts),
times as (
    select game_id, team_id, player_id, sum(u - t) / 10 as seconds from shift_pieces p
    where exists (from shifts x where x.game_id = p.game_id and x.team_id = p.team_id and x.player_id = p.player_id and x.s <= p.t and p.u <= x.e)
    group by all
),
lines as (
    select game_id, teamId as team_id, personId as player_id, sum(shotValue) filter (where shotResult = 'Made') as points,
        {", ".join(f"count(*) filter (where {test}) as {name}" for name, test in _COUNTS.items())}
    from actions group by all
),
people as (select game_id, team_id, player_id from lines union select game_id, team_id, player_id from shifts)
select game_id, team_id, player_id, coalesce(seconds, 0) as seconds, cast(coalesce(points, 0) as bigint) as points,
    {", ".join(f"coalesce({name}, 0) as {name}" for name in _COUNTS)}
from people left join lines using (game_id, team_id, player_id) left join times using (game_id, team_id, player_id)
where team_id <> 0 and player_id <> 0 and player_id not between 1610612000 and 1610613000"""

# A possession starts where the action with the ball before it, in the same period, is the other team's.
POSSESSION_LOG_SQL = LINEUP_CHAIN + """,
ball as (
    select * from actions where game_id in (select game_id from stints) and teamId <> 0
      and actionType in ('Made Shot', 'Missed Shot', 'Free Throw', 'Turnover')
),
openers as (
    select game_id, period, teamId as team_id, action_id from ball b
    where b.teamId is distinct from (
        select arg_max(p.teamId, p.action_id) from ball p where p.game_id = b.game_id and p.period = b.period and p.action_id < b.action_id)
),
spans as (
    select *, row_number() over (partition by game_id order by action_id) as possession_no,
        lead(action_id) over (partition by game_id, period order by action_id) as following
    from openers
),
sides as (
    select *, row_number() over (partition by game_id, team_id order by start_ds) = 1 as opens from stints
)
select s.game_id, cast(s.possession_no as int) as possession_no, s.period, s.team_id, s.action_id as first_action_id,
    max(b.action_id) as last_action_id, cast(coalesce(sum(b.shotValue) filter (where b.shotResult = 'Made'), 0) as bigint) as points,
    (select arg_min(lineup_hash, stint_id) from sides x where x.game_id = s.game_id and x.team_id = s.team_id and s.action_id <= x.end_num
      and (s.action_id > x.start_num or (x.opens and s.action_id = x.start_num))) as offense_lineup,
    (select arg_min(lineup_hash, stint_id) from sides x where x.game_id = s.game_id and x.team_id <> s.team_id and s.action_id <= x.end_num
      and (s.action_id > x.start_num or (x.opens and s.action_id = x.start_num))) as defense_lineup
from spans s join ball b on b.game_id = s.game_id and b.period = s.period and b.action_id >= s.action_id
  and (s.following is null or b.action_id < s.following)
group by s.game_id, s.possession_no, s.period, s.team_id, s.action_id"""

ROTATION_CHART_SQL = LINEUP_CHAIN + """,
seasons as (select cast(GAME_ID as int) as game_id, max(season) as season from schedule group by 1),
minutes as (select cast(range as int) as minute from range(1, 200)),
shares as (
    select s.*, n.season, m.minute, least(s.end_ds, 600 * m.minute) - greatest(s.start_ds, 600 * (m.minute - 1)) as ds
    from stints s join seasons n using (game_id) join minutes m on s.start_ds < 600 * m.minute and s.end_ds > 600 * (m.minute - 1)
),
team_time as (select team_id, season, minute, sum(ds) as team_ds from shares group by all),
player_time as (
    select s.team_id, s.season, u.player_id, s.minute, sum(s.ds) as ds, count(distinct s.game_id) as games
    from shares s, unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) as u(player_id) group by all
)
select team_id, season, player_id, minute, ds / 10 as seconds, games, 100 * ds / team_ds as on_court_pct
from player_time join team_time using (team_id, season, minute)"""
