"""Reference SQL (DuckDB dialect) for the core lineup chain, used as a test oracle.

Each constant is one standalone query over views named like the landed
feeds (``playbyplay``, ``rotations``, ``team_box``, ``player_profiles``).
They state the definitions as directly as SQL allows -- the nearest action
is found by comparing an edge with every action of its game, the latest
version by numbering versions -- so they check the Spark plans, which use
running windows and partial aggregation instead, by a different route.
"""

from __future__ import annotations


def _r2(num: str, den: str) -> str:
    """num/den rounded half away from zero to 2 places, NULL unless den > 0 (exact integer form)."""
    return (
        f"(case when ({den}) > 0 then cast(sign({num}) * ((200 * abs({num}) + ({den})) "
        f"// (2 * ({den}))) as double) / 100 end)"
    )


# The chain as common table expressions; every query below selects from it.
LINEUP_CHAIN = f"""
with
latest as (
    select * from playbyplay
    qualify row_number() over (partition by gameId, actionId order by landedAt desc) = 1
),
clock_parts as (
    select
        cast(gameId as int) as game_id, actionId as action_id, period, clock, teamId, personId,
        playerName, playerNameI, description, actionType, subType, shotValue, shotResult,
        case when regexp_full_match(clock, 'PT[0-9]+M[0-9]+(\\.[0-9]+)?S')
              and cast(regexp_extract(clock, 'M([0-9.]+)S', 1) as double) < 60
             then cast(regexp_extract(clock, 'PT([0-9]+)M', 1) as double) * 60
                  + cast(regexp_extract(clock, 'M([0-9.]+)S', 1) as double)
        end as c
    from latest
),
timed as (
    select *,
        c as seconds_left_in_quarter,
        case when period <= 4 then c + 720 * (4 - period) else c end as seconds_left_in_game,
        case when period <= 4 then 2880 - (c + 720 * (4 - period)) else 2880 + 300 * (period - 4) - c end
            as seconds_into_game
    from clock_parts
),
actions as (
    select *, cast(round(seconds_into_game * 10) as int) as elapsed_ds from timed
),
spells as (
    select distinct
        cast(GAME_ID as int) as game_id, TEAM_ID as team_id, PERSON_ID as player_id,
        cast(round(IN_TIME_REAL) as int) as in_ds, cast(round(OUT_TIME_REAL) as int) as out_ds
    from rotations
),
closed_teams as (
    select game_id, team_id from spells group by game_id, team_id
    having count(*) filter (where out_ds is null) = 0
),
cuts as (
    select distinct game_id, team_id, unnest([in_ds, out_ds]) as t
    from spells semi join closed_teams using (game_id, team_id)
),
pieces as (
    select game_id, team_id, t as start_ds, lead(t) over (partition by game_id, team_id order by t) as end_ds
    from cuts
),
timeline as (
    select g.game_id, g.team_id, g.start_ds, g.end_ds,
        coalesce(list_sort(list(s.player_id) filter (where s.player_id is not null)), []::bigint[]) as players
    from pieces g
    left join spells s
      on s.game_id = g.game_id and s.team_id = g.team_id and s.in_ds <= g.start_ds and g.start_ds < s.out_ds
    where g.end_ds is not null
    group by g.game_id, g.team_id, g.start_ds, g.end_ds
),
played as (
    select cast(gameId as int) as game_id,
        bool_or(not coalesce(regexp_full_match(clock, 'PT[0-9]+M[0-9]+\\.[0-9]+S')
                and cast(regexp_extract(clock, 'M([0-9]+\\.[0-9]+)S', 1) as double) < 60, false)) as bad_clock
    from playbyplay group by 1
),
rotation_facts as (
    select cast(GAME_ID as int) as game_id, count(distinct TEAM_ID) as n_teams,
        bool_or(OUT_TIME_REAL is null) as has_open
    from rotations group by 1
),
five_facts as (
    select game_id, bool_or(len(players) <> 5) as off_five from timeline group by 1
),
box_facts as (
    select cast(gameId as int) as game_id, bool_or(ordinal = 0) as has_home, bool_or(ordinal = 1) as has_away
    from team_box group by 1
),
checks as (
    select p.game_id, p.bad_clock,
        coalesce(r.has_open, false) as incomplete,
        coalesce(r.n_teams, 0) < 2 as missing_team,
        not (coalesce(b.has_home, false) and coalesce(b.has_away, false)) as missing_box,
        not coalesce(r.has_open, false) and coalesce(f.off_five, false) as not_five
    from played p
    left join rotation_facts r using (game_id)
    left join five_facts f using (game_id)
    left join box_facts b using (game_id)
),
rejects as (
    select game_id, 'bad_clock' as reason from checks where bad_clock
    union all select game_id, 'incomplete' from checks where incomplete
    union all select game_id, 'missing_box' from checks where missing_box
    union all select game_id, 'missing_team' from checks where missing_team
    union all select game_id, 'not_five' from checks where not_five
),
loadable as (
    select game_id from played where game_id not in (select game_id from rejects)
),
edges as (
    select distinct game_id, team_id, unnest([start_ds, end_ds]) as edge_ds from timeline
),
snaps as (
    select e.game_id, e.team_id, e.edge_ds, a.action_id, abs(a.elapsed_ds - e.edge_ds) as distance_ds
    from edges e join actions a on a.game_id = e.game_id and a.elapsed_ds is not null
    qualify row_number() over (
        partition by e.game_id, e.team_id, e.edge_ds order by abs(a.elapsed_ds - e.edge_ds), a.action_id
    ) = 1
),
stints as (
    select
        cast(t.game_id as bigint) * 100000
            + row_number() over (partition by t.game_id order by t.team_id, t.start_ds) as stint_id,
        t.game_id, t.team_id, t.start_ds, t.end_ds,
        s.action_id as start_num, e.action_id as end_num,
        cast((t.end_ds - t.start_ds + 5) // 10 as int) as duration_secs,
        t.players[1] as player1_id, t.players[2] as player2_id, t.players[3] as player3_id,
        t.players[4] as player4_id, t.players[5] as player5_id,
        array_to_string(cast(t.players as varchar[]), '-') as lineup_hash
    from timeline t
    left join snaps s on s.game_id = t.game_id and s.team_id = t.team_id and s.edge_ds = t.start_ds
    left join snaps e on e.game_id = t.game_id and e.team_id = t.team_id and e.edge_ds = t.end_ds
    where t.game_id in (select game_id from loadable) and len(t.players) = 5
),
stint_actions as (
    select s.stint_id, s.game_id, s.team_id, a.action_id, a.teamId, a.actionType, a.shotValue, a.shotResult,
        case when a.teamId = s.team_id then 'offense' else 'defense' end as side
    from stints s join actions a on a.game_id = s.game_id and a.action_id between s.start_num and s.end_num
),
scoring as (
    select stint_id,
        cast(coalesce(sum(shotValue) filter (where side = 'offense' and shotResult = 'Made'), 0) as bigint) as S,
        cast(coalesce(sum(shotValue) filter (where side = 'defense' and shotResult = 'Made'), 0) as bigint) as A,
        count(*) filter (where side = 'offense' and actionType in ('Made Shot', 'Missed Shot')) as F,
        count(*) filter (where side = 'offense') as offensive_events,
        count(*) filter (where side = 'defense') as defensive_events
    from stint_actions group by stint_id
),
stint_stats as (
    select s.stint_id, s.game_id, s.team_id, s.lineup_hash,
        s.player1_id, s.player2_id, s.player3_id, s.player4_id, s.player5_id,
        s.duration_secs,
        k.S as points_scored, k.A as points_allowed, k.S - k.A as plus_minus, k.F as possessions,
        {_r2("60 * k.S", "s.duration_secs")} as points_per_minute,
        {_r2("60 * k.A", "s.duration_secs")} as points_allowed_per_minute,
        case when k.F > 0 and 24 * k.F >= s.duration_secs then {_r2("100 * k.S", "k.F")} end as offensive_rating,
        case when k.F > 0 and 24 * k.F >= s.duration_secs then {_r2("100 * k.A", "k.F")} end as defensive_rating,
        case when k.F > 0 and 24 * k.F >= s.duration_secs then {_r2("100 * (k.S - k.A)", "k.F")} end as net_rating
    from stints s join scoring k using (stint_id)
),
box_rows as (
    select distinct cast(gameId as int) as game_id, ordinal, teamId, points from team_box
),
games as (
    select h.game_id, h.teamId as home_team_id, a.teamId as away_team_id, h.points as home_score, a.points as away_score
    from box_rows h join box_rows a on a.game_id = h.game_id and a.ordinal = 1
    where h.ordinal = 0
),
profiles as (
    select * from player_profiles
    qualify row_number() over (partition by PERSON_ID order by fetched_at desc) = 1
),
players as (
    select PERSON_ID as player_id,
        coalesce(case when trim(PLAYER_SLUG) <> '' then PLAYER_SLUG end, DISPLAY_FIRST_LAST) as player_name,
        POSITION as position,
        case when trim(HEIGHT) <> '' then HEIGHT end as height,
        case when regexp_full_match(trim(WEIGHT), '[+-]?[0-9]+') then try_cast(trim(WEIGHT) as int) end as weight
    from profiles
)
"""

GAME_CLOCK_SQL = (
    LINEUP_CHAIN
    + """select game_id, action_id, period, seconds_left_in_quarter, seconds_left_in_game,
    seconds_into_game, elapsed_ds from actions"""
)

GAMES_FROM_BOX_SQL = LINEUP_CHAIN + "select * from games"

NORMALIZE_PLAYERS_SQL = LINEUP_CHAIN + "select * from players"

LINEUP_TIMELINE_SQL = (
    LINEUP_CHAIN + "select game_id, team_id, start_ds, end_ds, players, cast(len(players) as int) as n_players from timeline"
)

SNAP_BOUNDARIES_SQL = LINEUP_CHAIN + "select game_id, team_id, edge_ds, action_id, cast(distance_ds as int) as distance_ds from snaps"

GAME_REJECTS_SQL = LINEUP_CHAIN + "select game_id, reason from rejects"

LINEUP_STINTS_SQL = LINEUP_CHAIN + "select * from stints"

STINT_EVENTS_SQL = LINEUP_CHAIN + "select stint_id, game_id, team_id, action_id, side from stint_actions"

STINT_SCORING_SQL = (
    LINEUP_CHAIN
    + """select stint_id, S as points_scored, A as points_allowed, F as possessions,
    offensive_events, defensive_events from scoring"""
)

LINEUP_STINT_STATS_SQL = LINEUP_CHAIN + "select * from stint_stats"

# Bodies of the three roll-up views, over the chain's ``stint_stats``.
LINEUP_AGG_BODY = f"""select lineup_hash, team_id,
    any_value(player1_id) as player1_id, any_value(player2_id) as player2_id, any_value(player3_id) as player3_id,
    any_value(player4_id) as player4_id, any_value(player5_id) as player5_id,
    count(distinct game_id) as games_played,
    count(*) as total_stints,
    cast(sum(duration_secs) as bigint) as total_seconds,
    {_r2("sum(duration_secs)", "60")} as total_minutes,
    cast(sum(points_scored) as bigint) as total_points_scored,
    cast(sum(points_allowed) as bigint) as total_points_allowed,
    cast(sum(plus_minus) as bigint) as total_plus_minus,
    {_r2("sum(points_scored)", "count(*)")} as avg_points_per_stint,
    {_r2("sum(points_allowed)", "count(*)")} as avg_points_allowed_per_stint,
    {_r2("sum(plus_minus)", "count(*)")} as avg_plus_minus_per_stint,
    {_r2("100 * sum(points_scored)", "sum(possessions)")} as avg_offensive_rating,
    {_r2("100 * sum(points_allowed)", "sum(possessions)")} as avg_defensive_rating,
    {_r2("100 * sum(plus_minus)", "sum(possessions)")} as avg_net_rating,
    {_r2("60 * sum(points_scored)", "sum(duration_secs)")} as overall_points_per_minute,
    {_r2("60 * sum(points_allowed)", "sum(duration_secs)")} as overall_points_allowed_per_minute
from stint_stats group by lineup_hash, team_id"""

ON_COURT_CTE = f"""on_court as (
    select u.player_id, s.* exclude (player1_id, player2_id, player3_id, player4_id, player5_id)
    from stint_stats s, unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) as u(player_id)
)"""

PLAYER_IMPACT_BODY = f"""select o.player_id, p.player_name, p.position, o.team_id,
    count(distinct o.game_id) as games_played,
    count(*) as stints_played,
    cast(sum(o.duration_secs) as bigint) as total_seconds,
    {_r2("sum(o.duration_secs)", "60")} as total_minutes,
    cast(sum(o.points_scored) as bigint) as on_court_points_scored,
    cast(sum(o.points_allowed) as bigint) as on_court_points_allowed,
    cast(sum(o.plus_minus) as bigint) as on_court_plus_minus,
    {_r2("sum(o.plus_minus)", "count(*)")} as avg_plus_minus_per_stint,
    {_r2("100 * sum(o.points_scored)", "sum(o.possessions)")} as avg_offensive_rating,
    {_r2("100 * sum(o.points_allowed)", "sum(o.possessions)")} as avg_defensive_rating,
    {_r2("100 * sum(o.plus_minus)", "sum(o.possessions)")} as avg_net_rating,
    {_r2("2880 * sum(o.plus_minus)", "sum(o.duration_secs)")} as plus_minus_per_48min
from on_court o join players p using (player_id)
group by o.player_id, p.player_name, p.position, o.team_id"""

GAME_LINEUPS_BODY = f"""select g.game_id, g.home_team_id, g.away_team_id, g.home_score, g.away_score, s.team_id, s.lineup_hash,
    case when s.team_id = g.home_team_id then (case when g.home_score > g.away_score then 'W' else 'L' end)
         when s.team_id = g.away_team_id then (case when g.away_score > g.home_score then 'W' else 'L' end)
    end as game_result,
    cast(sum(s.duration_secs) as bigint) as minutes_played_in_game,
    cast(sum(s.points_scored) as bigint) as points_scored_in_game,
    cast(sum(s.points_allowed) as bigint) as points_allowed_in_game,
    cast(sum(s.plus_minus) as bigint) as plus_minus_in_game,
    {_r2("sum(cast(round(s.net_rating * 100) as bigint))", "100 * count(s.net_rating)")} as avg_net_rating_in_game
from stint_stats s join games g using (game_id)
group by g.game_id, g.home_team_id, g.away_team_id, g.home_score, g.away_score, s.team_id, s.lineup_hash"""

LINEUP_AGGREGATED_STATS_SQL = LINEUP_CHAIN + LINEUP_AGG_BODY

PLAYER_IMPACT_STATS_SQL = LINEUP_CHAIN + ", " + ON_COURT_CTE + "\n" + PLAYER_IMPACT_BODY

GAME_LINEUP_SUMMARY_SQL = LINEUP_CHAIN + GAME_LINEUPS_BODY

# The chain plus the three views as ``lineup_agg``, ``player_impact`` and ``game_lineups``.
VIEWS_CHAIN = (
    LINEUP_CHAIN
    + ", "
    + ON_COURT_CTE
    + ",\nlineup_agg as (\n"
    + LINEUP_AGG_BODY
    + "\n),\nplayer_impact as (\n"
    + PLAYER_IMPACT_BODY
    + "\n),\ngame_lineups as (\n"
    + GAME_LINEUPS_BODY
    + "\n)\n"
)

LINEUP_TOTALS_SQL = VIEWS_CHAIN + """select team_id, sum(total_minutes) as total_minutes,
    cast(sum(total_plus_minus) as bigint) as total_plus_minus, cast(sum(games_played) as bigint) as games_played
from lineup_agg group by team_id"""

LINEUP_RATING_MEANS_SQL = VIEWS_CHAIN + """select team_id, avg(avg_net_rating) as avg_net_rating,
    avg(avg_offensive_rating) as offensive_rating, avg(avg_defensive_rating) as defensive_rating
from lineup_agg group by team_id"""

NET_RATING_SIGN_SQL = VIEWS_CHAIN + """select team_id,
    case when avg(avg_net_rating) > 0 then 'Positive' else 'Negative' end as sign
from lineup_agg group by team_id"""

WIN_PERCENTAGE_SQL = VIEWS_CHAIN + """select team_id,
    100.0 * count(*) filter (where game_result = 'W') / count(*) as win_percentage
from game_lineups group by team_id"""

QUALIFIED_LINEUPS_SQL = VIEWS_CHAIN + """select lineup_hash, team_id,
    cast(case when total_minutes >= 10 then 1 else 0 end as int) as qualified
from lineup_agg"""

PLAYER_MEASURES_SQL = VIEWS_CHAIN + """select position, avg(plus_minus_per_48min) as impact_per_48,
    avg(avg_net_rating) as net_rating, sum(total_minutes) as total_minutes, count(*) as n_players
from player_impact group by position"""

SUMMARY_CARDS_SQL = VIEWS_CHAIN + """select
    (select count(*) from lineup_agg) as lineups_used,
    (select avg(avg_net_rating) from lineup_agg) as avg_net_rating,
    (select count(distinct game_id) from stint_stats) as games_analysed"""

WIN_LOSS_RECORD_SQL = VIEWS_CHAIN + """select team_id, game_result, count(distinct game_id) as games
from game_lineups group by team_id, game_result"""

LINEUP_WIN_LOSS_SPLIT_SQL = VIEWS_CHAIN + """select lineup_hash, team_id,
    avg(plus_minus_in_game) filter (where game_result = 'W') as avg_plus_minus_wins,
    avg(plus_minus_in_game) filter (where game_result = 'L') as avg_plus_minus_losses
from game_lineups group by lineup_hash, team_id"""

TOP_LINEUPS_NET_RATING_SQL = VIEWS_CHAIN + """select
    cast(row_number() over (order by avg_net_rating desc nulls last, lineup_hash, team_id) as int) as rank,
    lineup_hash, team_id, total_minutes, games_played, avg_net_rating, total_plus_minus
from lineup_agg where total_minutes >= 20
order by avg_net_rating desc nulls last, lineup_hash, team_id limit 10"""

TOP_LINEUPS_PLUS_MINUS_SQL = VIEWS_CHAIN + """select
    cast(row_number() over (order by total_plus_minus desc, lineup_hash, team_id) as int) as rank,
    lineup_hash, team_id, total_plus_minus, total_minutes
from lineup_agg order by total_plus_minus desc, lineup_hash, team_id limit 15"""

PLAYER_RANKING_PER48_SQL = VIEWS_CHAIN + """select
    cast(row_number() over (order by plus_minus_per_48min desc nulls last, player_id, team_id) as int) as rank,
    player_id, player_name, team_id, total_minutes, plus_minus_per_48min
from player_impact where total_minutes >= 30"""

TOP_PLAYERS_NET_RATING_SQL = VIEWS_CHAIN + """select
    cast(row_number() over (order by avg_net_rating desc nulls last, player_id, team_id) as int) as rank,
    player_id, player_name, team_id, avg_net_rating, total_minutes
from player_impact order by avg_net_rating desc nulls last, player_id, team_id limit 10"""

NORMALIZE_EVENTS_SQL = LINEUP_CHAIN + """select cast(game_id as bigint) * 100000 + action_id as event_id,
    game_id, action_id, period, clock, seconds_left_in_game, seconds_into_game,
    case when personId <> 0 then personId end as player_id, playerNameI as player_name,
    case when teamId <> 0 then teamId end as team_id, description,
    actionType as action_type, subType as action_subtype, shotValue as shot_value, shotResult as shot_result
from actions"""

GAME_TEAMS_SQL = """select cast(gameId as int) as game_id,
    coalesce(list_sort(list(distinct teamId) filter (where teamId is not null and teamId <> 0)), []::bigint[]) as teams,
    cast(len(coalesce(list(distinct teamId) filter (where teamId is not null and teamId <> 0), [])) as int) as n_teams,
    len(coalesce(list(distinct teamId) filter (where teamId is not null and teamId <> 0), [])) < 2 as incomplete
from playbyplay group by gameId"""

REAL_PLAYER_IDS_SQL = """select distinct personId as player_id from playbyplay
where personId is not null and personId <> 0 and personId not between 1610612000 and 1610613000"""

FEED_PROFILE_SQL = """select 'events' as feed, actionType as value, count(*) as n_rows from playbyplay group by actionType
union all
select 'rotations', cast(TEAM_ID as varchar), count(*) from rotations group by TEAM_ID"""

MISSING_PLAYERS_SQL = LINEUP_CHAIN + """select distinct u.player_id
from stints, unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) as u(player_id)
where u.player_id is not null and not exists (select 1 from players p where p.player_id = u.player_id)
order by 1"""

ORPHAN_LINEUP_COUNT_SQL = VIEWS_CHAIN + """select count(*) as orphan_lineups from (
    select distinct l.lineup_hash, l.team_id
    from lineup_agg l, unnest([l.player1_id, l.player2_id, l.player3_id, l.player4_id, l.player5_id]) as u(pid)
    where not exists (select 1 from players p where p.player_id = u.pid)
)"""

SHARED_LINEUPS_SQL = LINEUP_CHAIN + """select game_id, lineup_hash, count(distinct team_id) as n_teams,
    list_sort(list(distinct team_id)) as teams
from stints group by game_id, lineup_hash having count(distinct team_id) >= 2"""

LINEUP_OWNERSHIP_SQL = LINEUP_CHAIN + """select lineup_hash, count(*) as n_stints, count(distinct team_id) as n_teams,
    count(distinct team_id) > 1 as shared
from stints group by lineup_hash"""

OPPONENT_LINEUP_OVERLAP_SQL = LINEUP_CHAIN + """select game_id, lineup_hash from stints
group by game_id, lineup_hash having count(distinct team_id) >= 2"""

RATING_COVERAGE_SQL = LINEUP_CHAIN + """select count(*) as stints_with_possessions, count(net_rating) as rated_stints,
    count(*) - count(net_rating) as null_ratings
from stint_stats where possessions > 0"""

CLOSE_GAME_LINEUPS_SQL = VIEWS_CHAIN + """select game_id, team_id, lineup_hash,
    cast(abs(home_score - away_score) as int) as final_margin, game_result, plus_minus_in_game
from game_lineups where abs(home_score - away_score) <= 5"""

LINEUP_BY_OPPONENT_SQL = LINEUP_CHAIN + f"""select s.lineup_hash, s.team_id,
    case when s.team_id = g.home_team_id then g.away_team_id else g.home_team_id end as opponent_team_id,
    count(distinct s.game_id) as games_played,
    cast(sum(s.duration_secs) as bigint) as total_seconds,
    cast(sum(s.plus_minus) as bigint) as total_plus_minus,
    {_r2("100 * sum(s.plus_minus)", "sum(s.possessions)")} as net_rating
from stint_stats s join games g using (game_id)
where s.team_id = g.home_team_id or s.team_id = g.away_team_id
group by 1, 2, 3"""

SEASON_TYPE_SPLIT_SQL = LINEUP_CHAIN + f"""select lineup_hash, team_id,
    case substr(lpad(cast(game_id as varchar), 10, '0'), 2, 1)
        when '1' then 'preseason' when '2' then 'regular' when '4' then 'playoffs' else 'other' end as season_type,
    count(distinct game_id) as games_played,
    cast(sum(duration_secs) as bigint) as total_seconds,
    cast(sum(plus_minus) as bigint) as total_plus_minus,
    {_r2("100 * sum(plus_minus)", "sum(possessions)")} as net_rating
from stint_stats group by 1, 2, 3"""

TEAM_LABELS_SQL = VIEWS_CHAIN + """select l.lineup_hash, l.team_id, t.full_name as team_name, t.abbreviation,
    l.total_minutes, l.avg_net_rating
from lineup_agg l left join teams t on t.id = l.team_id"""

_NAMES = ", ".join(
    f"coalesce(p{i}.player_name, '') as player{i}_name" for i in range(1, 6)
)
_NAME_JOINS = "\n".join(
    f"left join players p{i} on p{i}.player_id = l.player{i}_id" for i in range(1, 6)
)
_LABEL = " || ', ' || ".join(f"coalesce(p{i}.player_name, '')" for i in range(1, 6))

LINEUP_NAMES_SQL = (
    VIEWS_CHAIN
    + f"select l.lineup_hash, l.team_id, {_NAMES}, {_LABEL} as lineup_names\nfrom lineup_agg l\n{_NAME_JOINS}"
)

TOP_LINEUPS_MINUTES_SQL = (
    VIEWS_CHAIN
    + f""", named as (select l.lineup_hash, l.team_id, l.total_minutes, {_LABEL} as lineup_names
    from lineup_agg l
    {_NAME_JOINS})
select cast(row_number() over (order by total_minutes desc, lineup_hash, team_id) as int) as rank,
    lineup_hash, team_id, total_minutes, lineup_names
from named order by total_minutes desc, lineup_hash, team_id limit 15"""
)

# ---- jobs and streams whose result the chain states directly ----------------

UPSERT_EVENT_CORRECTIONS_SQL = LINEUP_CHAIN + """select cast(gameId as int) as game_id, actionId as action_id,
    shotValue as shot_value, shotResult as shot_result, description, landedAt at time zone 'UTC' as landed_at
from latest"""

STREAM_EVENT_LANDING_SQL = UPSERT_EVENT_CORRECTIONS_SQL

LIVE_GAME_SCORE_SQL = LINEUP_CHAIN + """select a.game_id, a.teamId as team_id,
    cast(coalesce(sum(a.shotValue) filter (where a.shotResult = 'Made'), 0) as bigint) as points,
    max(m.last_action_id) as last_action_id
from actions a join (select game_id, max(action_id) as last_action_id from actions group by game_id) m using (game_id)
where a.teamId is not null and a.teamId <> 0
group by a.game_id, a.teamId"""

LIVE_STINT_STATS_SQL = LINEUP_CHAIN + """select stint_id, game_id, team_id, lineup_hash, duration_secs,
    points_scored, points_allowed, plus_minus, possessions, net_rating
from stint_stats"""

REBUILD_STINTS_SQL = LINEUP_STINTS_SQL

CSV_ROUNDTRIP_SQL = TOP_LINEUPS_MINUTES_SQL.replace(
    "select cast(row_number() over (order by total_minutes desc, lineup_hash, team_id) as int) as rank,\n    lineup_hash",
    "select lineup_hash",
)

PENDING_GAMES_SQL = LINEUP_CHAIN + """select cast(GAME_ID as int) as game_id, min(season) as season,
    cast(GAME_ID as int) in (select game_id from played) as has_events
from schedule
where cast(GAME_ID as int) not in (select game_id from loadable)
group by 1"""

INGEST_SEASON_SQL = LINEUP_CHAIN + """select distinct cast(s.GAME_ID as int) as game_id,
    case when p.game_id is null then 'pending' when r.reason is not null then 'rejected' else 'loaded' end as status,
    r.reason
from schedule s
left join played p on p.game_id = cast(s.GAME_ID as int)
left join (select game_id, min(reason) as reason from rejects group by game_id) r on r.game_id = cast(s.GAME_ID as int)"""

REGISTER_VIEWS_SQL = VIEWS_CHAIN + """select 'lineup_stint_stats' as view_name, (select count(*) from stint_stats) as row_count
union all select 'lineup_aggregated_stats', (select count(*) from lineup_agg)
union all select 'player_impact_stats', (select count(*) from player_impact)
union all select 'game_lineup_summary', (select count(*) from game_lineups)"""

# ---- splits, trends and comparisons -------------------------------------------

_SLOTS = "[s.player1_id, s.player2_id, s.player3_id, s.player4_id, s.player5_id]"

SCHEDULE_FACTS = """, game_dates as (
    select cast(GAME_ID as int) as game_id, max(game_date) as game_date, max(season) as season
    from schedule group by 1
)
"""

RATING_QUADRANTS_SQL = VIEWS_CHAIN + """select l.lineup_hash, l.team_id, t.full_name as team_name, l.total_minutes,
    l.games_played, l.avg_offensive_rating, l.avg_defensive_rating,
    case when l.avg_offensive_rating > 110 then 'strong' when l.avg_offensive_rating is not null then 'weak' end
        as offense,
    case when l.avg_defensive_rating < 110 then 'strong' when l.avg_defensive_rating is not null then 'weak' end
        as defense
from lineup_agg l left join teams t on t.id = l.team_id"""

PLAYER_GAME_TREND_SQL = (
    LINEUP_CHAIN
    + SCHEDULE_FACTS
    + f"""select p.player_id, p.team_id, p.game_id, d.game_date,
    cast(sum(p.plus_minus) as bigint) as plus_minus, cast(sum(p.duration_secs) as bigint) as seconds
from (select u.player_id, s.team_id, s.game_id, s.plus_minus, s.duration_secs
      from stint_stats s, unnest({_SLOTS}) as u(player_id)) p
left join game_dates d using (game_id)
group by 1, 2, 3, 4"""
)

LINEUP_RECOMMENDATION_BY_OPPONENT_SQL = (
    LINEUP_CHAIN
    + ", by_opponent as ("
    + LINEUP_BY_OPPONENT_SQL[len(LINEUP_CHAIN):]
    + """)
select team_id, opponent_team_id, lineup_hash, net_rating, total_seconds
from by_opponent where total_seconds >= 600 and net_rating is not null
qualify row_number() over (partition by team_id, opponent_team_id order by net_rating desc, lineup_hash) = 1"""
)

STARTERS_VS_BENCH_SQL = (
    LINEUP_CHAIN
    + f""", openers as (
    select s.game_id, s.team_id, list_sort(list(distinct s.player_id)) as five
    from spells s
    join (select game_id, team_id, min(in_ds) as first_in from spells group by 1, 2) f
      on f.game_id = s.game_id and f.team_id = s.team_id and s.in_ds = f.first_in
    group by 1, 2
)
select s.team_id,
    case when len(o.five) = 5 and o.five = {_SLOTS} then 'starters' else 'bench' end as unit,
    count(*) as stints, cast(sum(s.duration_secs) as bigint) as total_seconds,
    cast(sum(s.plus_minus) as bigint) as total_plus_minus,
    {_r2("100 * sum(s.plus_minus)", "sum(s.possessions)")} as net_rating
from stint_stats s left join openers o on o.game_id = s.game_id and o.team_id = s.team_id
group by 1, 2"""
)

PLAYER_ON_OFF_SQL = (
    LINEUP_CHAIN
    + f""", played_in as (
    select distinct u.player_id, s.team_id, s.game_id from stint_stats s, unnest({_SLOTS}) as u(player_id)
),
sides as (
    select o.player_id, o.team_id, s.duration_secs, s.plus_minus, s.possessions,
        list_contains({_SLOTS}, o.player_id) as is_on
    from played_in o join stint_stats s on s.team_id = o.team_id and s.game_id = o.game_id
),
totals as (
    select player_id, team_id,
        cast(coalesce(sum(duration_secs) filter (where is_on), 0) as bigint) as on_seconds,
        cast(coalesce(sum(duration_secs) filter (where not is_on), 0) as bigint) as off_seconds,
        {_r2("100 * coalesce(sum(plus_minus) filter (where is_on), 0)", "coalesce(sum(possessions) filter (where is_on), 0)")}
            as on_net_rating,
        {_r2("100 * coalesce(sum(plus_minus) filter (where not is_on), 0)", "coalesce(sum(possessions) filter (where not is_on), 0)")}
            as off_net_rating
    from sides group by 1, 2
)
select *, on_net_rating - off_net_rating as on_off_diff from totals"""
)

SEASON_LINEUP_COMPARISON_SQL = (
    LINEUP_CHAIN
    + SCHEDULE_FACTS
    + f"""select s.lineup_hash, s.team_id, d.season,
    count(distinct s.game_id) as games_played,
    cast(sum(s.duration_secs) as bigint) as total_seconds,
    cast(sum(s.plus_minus) as bigint) as total_plus_minus,
    {_r2("100 * sum(s.plus_minus)", "sum(s.possessions)")} as net_rating
from stint_stats s join game_dates d using (game_id)
group by 1, 2, 3"""
)

REST_DAY_SPLITS_SQL = (
    LINEUP_CHAIN
    + SCHEDULE_FACTS
    + f""", team_games as (
    select distinct cast(s.GAME_ID as int) as game_id, s.TEAM_ID as team_id, d.game_date
    from schedule s join game_dates d on d.game_id = cast(s.GAME_ID as int)
    where d.game_date is not null
),
rests as (
    select team_id, game_id,
        case when prev is not null and prev <> game_date then date_diff('day', prev, game_date) - 1 end as rest_days
    from (select *, lag(game_date) over (partition by team_id order by game_date, game_id) as prev from team_games)
)
select s.team_id,
    case when r.rest_days is null then 'none' when r.rest_days >= 3 then '3+' else cast(r.rest_days as varchar) end
        as rest_bucket,
    count(distinct s.game_id) as games,
    cast(sum(s.plus_minus) as bigint) as total_plus_minus,
    {_r2("100 * sum(s.plus_minus)", "sum(s.possessions)")} as net_rating
from stint_stats s left join rests r on r.team_id = s.team_id and r.game_id = s.game_id
group by 1, 2"""
)

LINEUP_FILTER_SQL = VIEWS_CHAIN + """select lineup_hash, team_id, games_played, total_minutes, total_plus_minus, avg_net_rating
from lineup_agg"""

GAME_STARTERS_SQL = """with spells as (
    select distinct cast(GAME_ID as int) as game_id, TEAM_ID as team_id, PERSON_ID as player_id,
        cast(round(IN_TIME_REAL) as int) as in_ds
    from rotations
),
from_rot as (
    select s.game_id, s.team_id, list_sort(list(distinct s.player_id)) as ids
    from spells s join (select game_id, team_id, min(in_ds) as first_in from spells group by 1, 2) f
      on f.game_id = s.game_id and f.team_id = s.team_id and s.in_ds = f.first_in
    group by 1, 2
),
from_box as (
    select cast(gameId as int) as game_id, teamId as team_id,
        coalesce(list_sort(list(distinct personId) filter (where trim(position) <> '')), []::bigint[]) as ids
    from player_box group by 1, 2
)
select coalesce(r.game_id, b.game_id) as game_id, coalesce(r.team_id, b.team_id) as team_id,
    coalesce(r.ids, []::bigint[]) as from_rotations, coalesce(b.ids, []::bigint[]) as from_box,
    coalesce(r.ids, []::bigint[]) = coalesce(b.ids, []::bigint[]) and len(coalesce(r.ids, [])) = 5 as agree
from from_rot r full outer join from_box b on r.game_id = b.game_id and r.team_id = b.team_id"""

PAIR_SUBSTITUTIONS_SQL = """with spells as (
    select distinct cast(GAME_ID as int) as game_id, TEAM_ID as team_id, PERSON_ID as player_id,
        cast(round(IN_TIME_REAL) as int) as in_ds, cast(round(OUT_TIME_REAL) as int) as out_ds
    from rotations
),
kept as (select * from spells where out_ds is null or out_ds <> in_ds),
first_in as (select game_id, team_id, min(in_ds) as t0 from kept group by 1, 2),
entering as (
    select distinct k.game_id, k.team_id, k.in_ds as time_ds, k.player_id from kept k join first_in f using (game_id, team_id)
    where k.in_ds > f.t0
),
leaving as (
    select distinct k.game_id, k.team_id, k.out_ds as time_ds, k.player_id from kept k join first_in f using (game_id, team_id)
    where k.out_ds is not null and k.out_ds > f.t0
),
e as (select *, row_number() over (partition by game_id, team_id, time_ds order by player_id) as pos from entering),
l as (select *, row_number() over (partition by game_id, team_id, time_ds order by player_id) as pos from leaving)
select coalesce(e.game_id, l.game_id) as game_id, coalesce(e.team_id, l.team_id) as team_id,
    coalesce(e.time_ds, l.time_ds) as time_ds, e.player_id as in_player_id, l.player_id as out_player_id
from e full outer join l on e.game_id = l.game_id and e.team_id = l.team_id and e.time_ds = l.time_ds and e.pos = l.pos"""

PLAYER_TRUE_SHOOTING_SQL = (
    LINEUP_CHAIN
    + SCHEDULE_FACTS
    + """select a.personId as player_id, a.teamId as team_id, d.season,
    cast(coalesce(sum(a.shotValue) filter (where a.shotResult = 'Made'), 0) as bigint) as pts,
    count(*) filter (where a.actionType in ('Made Shot', 'Missed Shot')) as fga,
    count(*) filter (where a.actionType = 'Free Throw') as fta,
    case when 2 * (count(*) filter (where a.actionType in ('Made Shot', 'Missed Shot'))
                   + 0.44 * count(*) filter (where a.actionType = 'Free Throw')) <> 0
         then coalesce(sum(a.shotValue) filter (where a.shotResult = 'Made'), 0)
              / (2 * (count(*) filter (where a.actionType in ('Made Shot', 'Missed Shot'))
                      + 0.44 * count(*) filter (where a.actionType = 'Free Throw')))
    end as ts_pct
from actions a join game_dates d using (game_id)
where a.personId is not null and a.personId <> 0 and a.personId not between 1610612000 and 1610613000
  and a.actionType in ('Made Shot', 'Missed Shot', 'Free Throw')
group by 1, 2, 3"""
)

# ---- the substitution path ---------------------------------------------------

_SUB = "'(?s)^SUB: (.*?) FOR (.*)$'"
_TRIM = "'^\\s+|\\s+$'"

SUBSTITUTIONS_CTE = f""", subs as (
    select game_id, action_id, period, teamId as team_id, personId as prev_id,
        case when regexp_matches(description, {_SUB})
             then regexp_replace(regexp_extract(description, {_SUB}, 2), {_TRIM}, '', 'g') end as prev_name,
        case when regexp_matches(description, {_SUB})
             then regexp_replace(regexp_extract(description, {_SUB}, 1), {_TRIM}, '', 'g') end as next_name
    from actions where actionType = 'Substitution'
),
named_actors as (
    select game_id, teamId as team_id, regexp_replace(playerName, {_TRIM}, '', 'g') as name,
        count(distinct personId) as n, min(personId) as pid
    from actions
    where personId is not null and personId <> 0 and personId not between 1610612000 and 1610613000
    group by 1, 2, 3
),
seasons as (select cast(GAME_ID as int) as game_id, max(season) as season from schedule group by 1),
roster_hits as (
    select s.game_id, s.action_id, count(distinct r.PLAYER_ID) as n, min(r.PLAYER_ID) as pid
    from subs s
    join seasons se on se.game_id = s.game_id
    join rosters r on r.team_id = s.team_id and r.season = se.season and contains(r.PLAYER, s.next_name)
    where s.next_name is not null and not exists (
        select 1 from named_actors e where e.game_id = s.game_id and e.team_id = s.team_id and e.name = s.next_name
    )
    group by 1, 2
),
resolved as (
    select s.game_id, s.action_id, s.team_id, s.next_name,
        case when e.n = 1 then e.pid when e.n is null and h.n = 1 then h.pid end as next_id
    from subs s
    left join named_actors e on e.game_id = s.game_id and e.team_id = s.team_id and e.name = s.next_name
    left join roster_hits h on h.game_id = s.game_id and h.action_id = s.action_id
)
"""

PARSE_SUBSTITUTIONS_SQL = LINEUP_CHAIN + SUBSTITUTIONS_CTE + "select * from subs"

RESOLVE_INCOMING_IDS_SQL = (
    LINEUP_CHAIN + SUBSTITUTIONS_CTE + "select *, next_id is not null as resolved from resolved"
)

SUBSTITUTION_NAME_SETS_SQL = (
    LINEUP_CHAIN
    + SUBSTITUTIONS_CTE
    + """, ins as (select distinct game_id, team_id, next_name as name from subs where next_name is not null),
outs as (select distinct game_id, team_id, prev_name as name from subs where prev_name is not null)
select coalesce(i.game_id, o.game_id) as game_id, coalesce(i.team_id, o.team_id) as team_id,
    coalesce(i.name, o.name) as name,
    case when i.name is not null and o.name is not null then 'both' when o.name is not null then 'out_only'
         else 'in_only' end as name_set
from ins i full outer join outs o
  on i.game_id = o.game_id and i.team_id is not distinct from o.team_id and i.name = o.name"""
)

PERIOD_STARTERS_SQL = (
    LINEUP_CHAIN
    + SUBSTITUTIONS_CTE
    + """, team_actions as (
    select game_id, teamId as team_id, period, action_id, personId from actions
    where teamId is not null and teamId <> 0
),
occurrences as (
    select game_id, team_id, period, personId as player_id, action_id, 0 as kind from team_actions
    where personId is not null and personId <> 0 and personId not between 1610612000 and 1610613000
    union all
    select r.game_id, r.team_id, a.period, r.next_id, r.action_id, 1
    from resolved r join actions a on a.game_id = r.game_id and a.action_id = r.action_id
    where r.next_id is not null
),
firsts as (
    select * from occurrences
    qualify row_number() over (partition by game_id, team_id, period, player_id order by action_id, kind) = 1
),
opened as (
    select game_id, team_id, period, list_sort(list(player_id)) as starters from firsts where kind = 0 group by 1, 2, 3
)
select g.game_id, g.team_id, g.period, coalesce(o.starters, []::bigint[]) as starters,
    cast(len(coalesce(o.starters, [])) as int) as n_starters, len(coalesce(o.starters, [])) = 5 as complete
from (select distinct game_id, team_id, period from team_actions) g
left join opened o on o.game_id = g.game_id and o.team_id = g.team_id and o.period = g.period"""
)

STEALS_BLOCKS_SQL = LINEUP_CHAIN + """select game_id, action_id, teamId as team_id, personId as player_id,
    case when regexp_matches(description, '(?i)\\bsteal\\b') then 'steal'
         when regexp_matches(description, '(?i)\\bblock\\b') then 'block' else 'other' end as kind
from actions where actionType = ''"""

ROSTER_SEARCH_SQL = """with pairs as (
    select distinct last_name as surname, substr(first_name, 1, 1) as initial from active_players where last_name <> ''
)
select distinct p.surname, p.initial, a.id, a.full_name
from pairs p join active_players a on contains(a.last_name, p.surname) and starts_with(a.first_name, p.initial)"""

# ---- the stored tables after loading every season ----------------------------

STORED_CTE = """, stored_events as (
    select cast(game_id as bigint) * 100000 + action_id as event_id, game_id, action_id,
        case when personId <> 0 then personId end as player_id,
        case when teamId <> 0 then teamId end as team_id
    from actions where game_id in (select game_id from loadable)
),
actor_ids as (
    select distinct player_id from stored_events
    where player_id not between 1610612000 and 1610613000
),
stored_players as (select * from players where player_id in (select player_id from actor_ids)),
stored_games as (select * from games where game_id in (select game_id from loadable)),
stored_teams as (select distinct id as team_id from teams),
violations as (
    select 'play_by_play' as table_name, 'fk_events_game' as constraint_name, cast(game_id as varchar) as key_value
    from (select distinct game_id from stored_events) where game_id not in (select game_id from stored_games)
    union all
    select 'lineup_stints', 'fk_stints_game', cast(game_id as varchar)
    from (select distinct game_id from stints) where game_id not in (select game_id from stored_games)
    union all
    select 'play_by_play', 'fk_events_player', cast(player_id as varchar)
    from actor_ids where player_id not in (select player_id from stored_players)
    union all
    select 'play_by_play', 'fk_events_team', cast(team_id as varchar)
    from (select distinct team_id from stored_events where team_id is not null)
    where team_id not in (select team_id from stored_teams)
    union all
    select 'games', 'fk_games_home', cast(home_team_id as varchar)
    from (select distinct home_team_id from stored_games) where home_team_id not in (select team_id from stored_teams)
    union all
    select 'games', 'fk_games_away', cast(away_team_id as varchar)
    from (select distinct away_team_id from stored_games) where away_team_id not in (select team_id from stored_teams)
    union all
    select 'players', 'pk_players', cast(player_id as varchar) from stored_players group by player_id having count(*) > 1
    union all
    select 'play_by_play', 'pk_play_by_play', cast(event_id as varchar) from stored_events group by event_id having count(*) > 1
    union all
    select 'lineup_stints', 'pk_lineup_stints', cast(stint_id as varchar) from stints group by stint_id having count(*) > 1
)
"""

ROW_COUNTS_SQL = (
    VIEWS_CHAIN
    + STORED_CTE
    + """select 'teams' as object_name, (select count(*) from stored_teams) as n_rows
union all select 'players', (select count(*) from stored_players)
union all select 'games', (select count(*) from stored_games)
union all select 'play_by_play', (select count(*) from stored_events)
union all select 'lineup_stints', (select count(*) from stints)
union all select 'lineup_stint_stats', (select count(*) from stint_stats)
union all select 'lineup_aggregated_stats', (select count(*) from lineup_agg)
union all select 'player_impact_stats',
    (select count(*) from player_impact where player_id in (select player_id from stored_players))
union all select 'game_lineup_summary', (select count(*) from game_lineups)"""
)

CONSTRAINT_VIOLATIONS_SQL = LINEUP_CHAIN + STORED_CTE + "select * from violations"

BACKFILL_PLAYERS_SQL = (
    LINEUP_CHAIN
    + STORED_CTE
    + """select * from players where player_id in (
    select u.player_id from stints, unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) as u(player_id)
) and player_id not in (select player_id from stored_players)"""
)

REFRESH_REPORT_TABLES_SQL = VIEWS_CHAIN + """select 'lineup_stint_stats' as table_name, (select count(*) from stint_stats) as row_count
union all select 'lineup_aggregated_stats', (select count(*) from lineup_agg)
union all select 'player_impact_stats', (select count(*) from player_impact)
union all select 'game_lineup_summary', (select count(*) from game_lineups)
union all select 'top_lineups_net_rating', least(10, (select count(*) from lineup_agg where total_minutes >= 20))
union all select 'top_lineups_plus_minus', least(15, (select count(*) from lineup_agg))
union all select 'player_ranking_per48', (select count(*) from player_impact where total_minutes >= 30)"""

APPEND_TABLES_SQL = LINEUP_CHAIN + """select 'play_by_play' as table_name, (select count(*) from actions) as rows_added,
    0::bigint as rows_skipped
union all select 'rotations',
    (select count(*) from (select distinct game_id, team_id, player_id, in_ds from spells)),
    (select count(*) from spells) - (select count(*) from (select distinct game_id, team_id, player_id, in_ds from spells))
union all select 'games', (select count(*) from games), 0
union all select 'lineup_stints', (select count(*) from stints), 0
union all select 'players', (select count(distinct player_id) from players), 0
union all select 'teams', (select count(distinct id) from teams), 0"""

QUALITY_REPORT_SQL = (
    VIEWS_CHAIN
    + STORED_CTE
    + """, missing as (
    select distinct u.player_id from stints, unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) as u(player_id)
    where u.player_id not in (select player_id from players)
),
orphans as (
    select distinct l.lineup_hash, l.team_id
    from lineup_agg l, unnest([l.player1_id, l.player2_id, l.player3_id, l.player4_id, l.player5_id]) as u(pid)
    where u.pid not in (select player_id from players)
),
shared as (select game_id, lineup_hash from stints group by 1, 2 having count(distinct team_id) >= 2),
counts as (
    select 'rejected_games' as check_name, (select count(*) from rejects) as findings
    union all select 'missing_players', (select count(*) from missing)
    union all select 'orphan_lineups', (select count(*) from orphans)
    union all select 'shared_lineups', (select count(*) from shared)
    union all select 'opponent_overlap', (select count(*) from shared)
    union all select 'constraint_violations', (select count(*) from violations)
    union all select 'unrated_stints', (select count(*) from stint_stats where possessions > 0 and net_rating is null)
)
select check_name, findings, findings = 0 as passed from counts"""
)

INGEST_GAME_SQL = LINEUP_CHAIN + """select p.game_id,
    case when r.reason is not null then 'rejected' else 'loaded' end as status, r.reason
from (select min(game_id) as game_id from played) p
left join (select game_id, min(reason) as reason from rejects group by game_id) r using (game_id)"""
