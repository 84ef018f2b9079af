"""Decode the scoring notation of plays: descriptions such as ``S8/G8.3-H;1X3(85)`` and pitch strings.

A description is an event, ``/`` modifiers, and after a ``.`` the runners' advances. Everything
here is a built-in expression over the columns ``play_description`` and ``pitches``.
"""

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a description starts, by outcome. The first match wins, so "SB" is a steal and not a single.
# A description that starts with a fielder's number is a field_out, and any other is unknown.
OUTCOME_PREFIXES = {
    "no_play": ("NP",),
    "running": ("SB", "CS", "PO", "WP", "PB", "BK", "DI"),
    "home_run": ("HR",),
    "hit_by_pitch": ("HP",),
    "walk": ("W", "IW"),
    "strikeout": ("K",),
    "single": ("S",),
    "double": ("D",),
    "triple": ("T",),
    "error": ("E",),
    "fielders_choice": ("FC",),
}

# Pitch letters by result. Any other letter is a pitch of result "other"; other characters are marks.
PITCH_LETTERS = {
    "ball": "BI",
    "called_strike": "C",
    "swinging_strike": "S",
    "foul": "FTL",
    "hit_batter": "H",
    "in_play": "X",
}

OUTCOME_COLUMNS = ("outcome", "is_plate_appearance", "is_at_bat", "hit_bases", "runs")

BASES = ("1", "2", "3")
BATTER = "B"
RUNNERS = (BATTER, *BASES)

_BALLS = PITCH_LETTERS["ball"]
_STRIKES = (
    PITCH_LETTERS["called_strike"]
    + PITCH_LETTERS["swinging_strike"]
    + PITCH_LETTERS["foul"]
)


def with_outcomes(plays: DataFrame) -> DataFrame:
    """Add ``outcome``, ``is_plate_appearance``, ``is_at_bat``, ``hit_bases`` and ``runs``; none is ever null."""
    by_prefix = " ".join(
        f"WHEN {_starts_with_any_sql(*prefixes)} THEN '{name}'"
        for name, prefixes in OUTCOME_PREFIXES.items()
    )
    by_fielder = "WHEN ascii(play_description) BETWEEN ascii('0') AND ascii('9') THEN 'field_out'"
    no_turn = "'no_play', 'running', 'unknown'"
    sacrifice = "contains(play_description, '/SF') OR contains(play_description, '/SH')"
    advances_home = "(octet_length(play_description) - octet_length(replace(play_description, '-H'))) div 2"
    return plays.selectExpr(
        "*", f"CASE {by_prefix} {by_fielder} ELSE 'unknown' END AS outcome"
    ).selectExpr(
        "*",
        f"outcome NOT IN ({no_turn}) AS is_plate_appearance",
        f"outcome NOT IN ({no_turn}, 'walk', 'hit_by_pitch') AND NOT ({sacrifice}) AS is_at_bat",
        "int(array_position(array('single', 'double', 'triple', 'home_run'), outcome)) AS hit_bases",
        f"""int(coalesce({advances_home}, 0)
            + if({_starts_with_any_sql("HR")} AND NOT contains(play_description, 'B-H'), 1, 0)) AS runs""",
    )


def with_moves(plays: DataFrame) -> DataFrame:
    """Add where batter and runners end up, to plays that have their outcomes, and ``outs_on_play``.

    ``to_B``, ``to_1``, ``to_2`` and ``to_3`` hold a base, ``H`` for home, ``X`` for out, or null for
    no move. An advance that is written out overrides what the event implies.
    """
    advances = """CASE WHEN contains(play_description, '.')
        THEN concat(';', substring(play_description, instr(play_description, '.') + 1)) END AS _advances"""
    moves = (f"""coalesce(
            nullif(regexp_extract(_advances, ';{runner}(?:-(?=[123H])|(?=X[123H]))(.)'), ''), {_implied_move_sql(runner)}
        ) AS to_{runner}""" for runner in RUNNERS)
    outs = " + ".join(f"int(to_{runner} <=> 'X')" for runner in RUNNERS)
    moved = plays.selectExpr("*", advances).selectExpr("*", *moves)
    return moved.selectExpr("*", f"{outs} AS outs_on_play").drop("_advances")


def with_fielding(plays: DataFrame) -> DataFrame:
    """Add the position numbers credited with ``putouts``, ``assists`` and ``errors``.

    The notation lists the fielders who handled the ball: the last has the putout and those before
    an assist each. ``99`` stands for a play that nobody recorded, and credits no one.
    """
    # All sequences of fielders are brought into one text, with a * after every putout.
    on_the_event = r"""CASE
        WHEN play_description RLIKE r'\A(?!99)\d' THEN regexp_replace(
            regexp_extract(play_description, r'\A(?:[0-9E]|\([B123]\))*+', 0), r'\(.\)|(?<=\d)\z', '*')
        WHEN startswith(play_description, 'K') AND NOT play_description RLIKE '[.;]B[-X]' THEN concat(
            coalesce(nullif(regexp_extract(play_description, r'\AK(\d+)'), ''), '2'), '*')
        END"""
    on_the_bases = (
        r"regexp_extract_all(play_description, r'(?:CS|PO|X)[123H]\((\d+(?:E\d)?)[)/]')"
    )
    throws = f"concat_ws(' ', {on_the_event}, concat(array_join({on_the_bases}, '* '), '*')) AS _throws"
    return (
        plays.selectExpr("*", throws)
        .selectExpr(
            "*",
            r"regexp_extract_all(_throws, r'(?<!E)([1-9])\*') AS putouts",
            r"array_distinct(regexp_extract_all(_throws, r'([1-9])(?=\*?E?(?!\1)[1-9])')) AS assists",
            "regexp_extract_all(coalesce(play_description, ''), 'E([1-9])') AS errors",
        )
        .drop("_throws")
    )


def pitch_letters() -> Column:
    """Return a play's pitches without the marks between them."""
    return F.regexp_replace("pitches", "[^A-Z]+", "")


def explode_pitches(plays: DataFrame, *keep: str) -> DataFrame:
    """Give one row per pitch: ``keep``, ``pitch_no``, ``code``, ``result``, ``balls_before`` and ``strikes_before``.

    The count stops at three balls and two strikes, so it follows from where those five pitches
    stand in the string. They are located once per play, and no window is needed.
    """
    kinds = "".join(
        "b" if letter in _BALLS else "s" if letter in _STRIKES else "-"
        for letter in ascii_uppercase
    )
    marks = ["b1", "b2", "b3", "s1", "s2"]
    places = (
        f"length(substring_index(kinds, '{kind}', {nth})) AS {kind}{nth}"
        for kind, nth in marks
    )
    results = " ".join(
        f"WHEN code IN ({', '.join(map(repr, letters))}) THEN '{name}'"
        for name, letters in PITCH_LETTERS.items()
    )
    return (
        plays.select(*keep, pitch_letters().alias("letters"))
        .selectExpr("*", f"translate(letters, '{ascii_uppercase}', '{kinds}') AS kinds")
        .selectExpr(*keep, "letters", *places)
        .selectExpr(
            *keep,
            *marks,
            "posexplode(split(nullif(letters, ''), '')) AS (earlier, code)",
        )
        .selectExpr(
            *keep,
            "earlier + 1 AS pitch_no",
            "code",
            f"CASE {results} ELSE 'other' END AS result",
            "int(earlier > b1) + int(earlier > b2) + int(earlier > b3) AS balls_before",
            "int(earlier > s1) + int(earlier > s2) AS strikes_before",
        )
    )


def count_before_last_pitch() -> Column:
    """Return the balls and strikes that another pitch follows, as two digits."""
    balls, strikes = (
        F.regexp_count("pitches", F.lit(f"[{kind}](?=[^A-Z]*+[A-Z])"))
        for kind in (_BALLS, _STRIKES)
    )
    return F.concat(
        F.least(balls, F.lit(3)).cast("string"),
        F.least(strikes, F.lit(2)).cast("string"),
    )


def _starts_with_any_sql(*prefixes: str) -> str:
    return (
        "("
        + " OR ".join(
            f"startswith(play_description, '{prefix}')" for prefix in prefixes
        )
        + ")"
    )


def _implied_move_sql(runner: str) -> str:
    if runner == BATTER:
        return """CASE
            WHEN NOT is_plate_appearance THEN NULL
            WHEN hit_bases > 0 THEN substring('123H', hit_bases, 1)
            WHEN outcome = 'strikeout' OR outcome = 'field_out' AND NOT contains(play_description, '/FO') THEN 'X'
            ELSE '1' END"""
    forced = f"outcome = 'field_out' AND contains(play_description, '({runner})')"
    put_out = f"WHEN {_starts_with_any_sql(f'PO{runner}')} OR {forced} THEN 'X'"
    if runner == BASES[-1]:
        return f"CASE {put_out} END"
    ahead = int(runner) + 1
    return f"CASE WHEN {_starts_with_any_sql(f'SB{ahead}')} THEN '{ahead}' WHEN {_starts_with_any_sql(f'CS{ahead}')} THEN 'X' {put_out} END"
