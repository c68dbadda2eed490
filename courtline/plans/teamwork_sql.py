"""Reference SQL (DuckDB dialect) for the reports of :mod:`courtline.plans.teamwork`."""

from __future__ import annotations

from courtline.plans.lineup_sql import LINEUP_CHAIN, _r2

_ON_COURT = "[player1_id, player2_id, player3_id, player4_id, player5_id]"

PLAYER_COMBINATIONS_SQL = LINEUP_CHAIN + f""",
listed as (
    select s.*, u.player_id from stint_stats s, unnest({_ON_COURT}) as u(player_id)
),
pairs as (
    select a.*, [a.player_id, b.player_id] as players from listed a join listed b
      on a.stint_id = b.stint_id and a.player_id < b.player_id
),
trios as (
    select a.* replace (list_append(a.players, b.player_id) as players) from pairs a join listed b
      on a.stint_id = b.stint_id and a.players[2] < b.player_id
),
foursomes as (
    select a.* replace (list_append(a.players, b.player_id) as players) from trios a join listed b
      on a.stint_id = b.stint_id and a.players[3] < b.player_id
),
together as (select * from pairs union all select * from trios union all select * from foursomes)
select team_id, array_to_string(cast(players as varchar[]), '-') as combination, cast(len(players) as int) as n_players,
    count(distinct game_id) as games_played, cast(sum(duration_secs) as bigint) as total_seconds,
    cast(sum(plus_minus) as bigint) as total_plus_minus,
    {_r2("100 * sum(plus_minus)", "sum(possessions)")} as net_rating
from together group by team_id, players"""

PLAYER_USAGE_RATE_SQL = LINEUP_CHAIN + f""",
seasons as (
    select cast(GAME_ID as int) as game_id, max(season) as season from schedule group by 1
),
played_games as (
    select u.player_id, s.team_id, s.game_id, sum(s.duration_secs) as seconds
    from stints s, unnest({_ON_COURT}) as u(player_id) group by all
),
plays as (
    select game_id, teamId, personId, case when actionType = 'Free Throw' then 0 else 1 end as whole,
        case when actionType = 'Free Throw' then 1 else 0 end as free_throw
    from actions where actionType in ('Made Shot', 'Missed Shot', 'Turnover', 'Free Throw')
),
sums as (
    select g.player_id, g.team_id, n.season,
        sum((select coalesce(sum(whole), 0) from plays p where p.game_id = g.game_id and p.teamId = g.team_id and p.personId = g.player_id))
          + 0.44::double * sum((select coalesce(sum(free_throw), 0) from plays p where p.game_id = g.game_id and p.teamId = g.team_id and p.personId = g.player_id))
          as player_plays,
        sum((select coalesce(sum(whole), 0) from plays p where p.game_id = g.game_id and p.teamId = g.team_id))
          + 0.44::double * sum((select coalesce(sum(free_throw), 0) from plays p where p.game_id = g.game_id and p.teamId = g.team_id))
          as team_plays,
        cast(sum(seconds) as bigint) as player_seconds,
        cast(sum((select sum(duration_secs) from stints s where s.game_id = g.game_id and s.team_id = g.team_id)) as bigint) as team_seconds
    from played_games g join seasons n using (game_id) group by all
)
select *, case when player_seconds * team_plays <> 0 then 100 * player_plays * team_seconds / (player_seconds * team_plays) end as usage_pct
from sums"""

CLUTCH_LINEUPS_SQL = LINEUP_CHAIN + f""",
ordered as (
    select *, row_number() over (partition by game_id, team_id order by start_ds) = 1 as opens from stints
),
once as (
    select s.lineup_hash, s.team_id, s.game_id, a.* exclude (game_id),
        (select coalesce(sum(case when b.teamId = s.team_id then b.shotValue else -b.shotValue end), 0) from actions b
         where b.game_id = s.game_id and b.action_id < a.action_id and b.shotResult = 'Made' and b.teamId <> 0) as lead
    from ordered s join actions a on a.game_id = s.game_id and a.action_id <= s.end_num
      and (a.action_id > s.start_num or (s.opens and a.action_id = s.start_num))
    where a.period >= 4 and a.seconds_left_in_quarter <= 300
),
sums as (
    select lineup_hash, team_id, count(distinct game_id) as games, count(*) as clutch_actions,
        cast(coalesce(sum(shotValue) filter (where teamId = team_id and shotResult = 'Made'), 0) as bigint) as points_scored,
        cast(coalesce(sum(shotValue) filter (where teamId is distinct from team_id and shotResult = 'Made'), 0) as bigint) as points_allowed,
        count(*) filter (where teamId = team_id and actionType in ('Made Shot', 'Missed Shot')) as possessions
    from once where abs(lead) <= 5 group by all
)
select *, points_scored - points_allowed as plus_minus,
    {_r2("100 * (points_scored - points_allowed)", "possessions")} as net_rating
from sums"""

SCORE_RECONCILIATION_SQL = LINEUP_CHAIN + """,
compared as (
    select b.game_id, b.ordinal, b.teamId as team_id, b.points as box_points,
        case when b.game_id in (select game_id from actions) then
            (select cast(coalesce(sum(shotValue), 0) as bigint) from actions a
             where a.game_id = b.game_id and a.teamId = b.teamId and a.shotResult = 'Made') end as event_points,
        (select cast(sum(points_scored) as bigint) from stint_stats s where s.game_id = b.game_id and s.team_id = b.teamId) as stint_points
    from box_rows b
)
select *, event_points - box_points as event_gap, stint_points - box_points as stint_gap from compared"""
