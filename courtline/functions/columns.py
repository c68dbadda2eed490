"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team ids occupy this range; a personId inside it is a team action
# (team rebound, team turnover), not a player.
TEAM_ID_LOW = 1610612000
TEAM_ID_HIGH = 1610613000

# Game length rules in seconds: four 12-minute periods, 5-minute overtimes.
REGULATION_PERIODS = 4
PERIOD_SECONDS = 720
OVERTIME_SECONDS = 300

# Clock text accepted for timing: PT<minutes>M<seconds>S, seconds may carry decimals.
CLOCK_PATTERN = r"^PT(\d+)M(\d+(?:\.\d+)?)S$"
# Clock text a loadable game must use throughout: PT<digits>M<digits>.<digits>S.
STRICT_CLOCK_PATTERN = r"^PT\d+M\d+\.\d+S$"


def game_id_int(text: Column | str) -> Column:
    """10-digit game id text to its integer value (NULL if not numeric)."""
    return F.expr(f"try_cast({text} as int)") if isinstance(text, str) else text.try_cast("int")


def game_id_text(game_id: Column | str) -> Column:
    """Integer game id to the 10-digit zero-padded text used by the feeds."""
    return F.lpad(F.col(game_id).cast("string") if isinstance(game_id, str) else game_id.cast("string"), 10, "0")


def is_team_id(col: Column) -> Column:
    return col.between(TEAM_ID_LOW, TEAM_ID_HIGH)


def is_real_player(person_id: Column) -> Column:
    """True for ids of actual players: not NULL, not 0 and not a team id."""
    return person_id.isNotNull() & (person_id != 0) & ~is_team_id(person_id)


def zero_to_null(col: Column) -> Column:
    return F.when(col != 0, col)


def blank_to_null(col: Column) -> Column:
    return F.when(F.trim(col) != "", col)


def clock_seconds(clock: Column) -> Column:
    """Seconds left in the period from clock text, NULL when malformed.

    Seconds of 60 or more are malformed too.
    """
    minutes = F.regexp_extract(clock, CLOCK_PATTERN, 1)
    seconds = F.regexp_extract(clock, CLOCK_PATTERN, 2)
    ok = clock.rlike(CLOCK_PATTERN) & (seconds.try_cast("double") < 60)
    return F.when(ok, minutes.try_cast("double") * 60 + seconds.try_cast("double"))


def is_bad_clock(clock: Column) -> Column:
    """True when clock text fails the strict form or has 60+ seconds; NULL text is bad."""
    seconds = F.regexp_extract(clock, r"^PT\d+M(\d+\.\d+)S$", 1)
    good = clock.rlike(STRICT_CLOCK_PATTERN) & (seconds.try_cast("double") < 60)
    return ~F.coalesce(good, F.lit(False))


def seconds_left_in_game(period: Column, left_in_period: Column) -> Column:
    return F.when(
        period <= REGULATION_PERIODS,
        left_in_period + F.lit(PERIOD_SECONDS) * (F.lit(REGULATION_PERIODS) - period),
    ).otherwise(left_in_period)


def seconds_into_game(period: Column, left_in_period: Column) -> Column:
    regulation = PERIOD_SECONDS * REGULATION_PERIODS
    return F.when(
        period <= REGULATION_PERIODS,
        F.lit(regulation) - seconds_left_in_game(period, left_in_period),
    ).otherwise(F.lit(regulation) + F.lit(OVERTIME_SECONDS) * (period - F.lit(REGULATION_PERIODS)) - left_in_period)


def ds_from_seconds(seconds: Column) -> Column:
    """Seconds (double) to whole tenths of a second."""
    return F.round(seconds * 10).cast("int")


def ds_to_secs(ds: Column) -> Column:
    """Tenths of a second to whole seconds, halves rounded up: (ds + 5) div 10."""
    return F.floor((ds + 5) / 10).cast("int")


def round2_ratio(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 2 places; NULL for a zero or NULL denominator.

    Exact integer arithmetic on longs: cents = (200*|num| + den) div (2*den).
    Both arguments must be integral and ``den`` non-negative.
    """
    n = num.cast("long")
    d = den.cast("long")
    top = F.abs(n) * 200 + d
    bottom = F.greatest(d * 2, F.lit(2).cast("long"))
    cents = ((top - top % bottom) / bottom).cast("long")
    return F.when(d > 0, F.signum(n) * cents / F.lit(100.0))


def cents(value: Column) -> Column:
    """A 2-place double as an exact count of hundredths."""
    return F.round(value * 100).cast("long")


def lineup_key(players: Column) -> Column:
    """Ids of a lineup as decimal text joined by '-', in ascending numeric order."""
    return F.array_join(F.transform(F.sort_array(players), lambda x: x.cast("string")), "-")


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
