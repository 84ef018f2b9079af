"""Generate schema-valid input tables that cover edge cases. All data, including malformed text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import write_tables, make_zip

PLAYERS = [f"p{number}" for number in range(14)] + ["unknown", "P1", "ñ7", None]
CLUBS = ["AAA", "BBB", "CCC", "DDD", "aaa", None]
NUMBERS = [
    "0",
    "-1",
    "72",
    " 68 ",
    "7.9",
    "7.",
    "-.5",
    ".",
    "+3",
    "180",
    "1e4",
    "12,500",
    "40000",
    "9" * 20,
    "٣",
    None,
]
INFO_VALUES = {
    "date": [f"20{year}-05-0{day}" for year in (18, 19) for day in (1, 2, 3, 8, 9)]
    + [
        "2019/05/04",
        " 2018/05/02 ",
        "2019-02-30",
        "2019-05-01 10:00:00",
        "2019-05/01",
        "soon",
        None,
    ],
    "inputtime": [
        "2019-05-01 23:59:59",
        "2019/05/01 12:05AM",
        "2019/05/01 12:05PM",
        "2019/05/01 3:05PM",
    ]
    + [
        "2019/05/01 13:05PM",
        "2019/05/01 3:05pm",
        "2019-03-10 02:30:00",
        "2019-05-01",
        "2019-05-01 25:00:00",
        None,
    ],
    "hometeam": CLUBS,
    "visteam": CLUBS,
    "site": ["P1", "P2", None],
    "umphome": ["u1", "u2", None],
    "usedh": ["true", " YES ", "n", "0", "maybe", None],
    **dict.fromkeys(["attendance", "temp", "timeofgame", "number"], NUMBERS),
}
EDGE_CASE_KEYS = [
    "Temp",
    "DayNight",
    "sheet.no",
    "gate count",
    "a`b",
    "año",
    "null",
    "GAME_ID",
    "umpchange",
    None,
]
EVENTS = (
    "K K23 K+WP W IW HP S8 S9/SH D7 DGR T9 HR HR/F7 E5/TH FC1 63 8/SF 64(1)3/GDP 54(2)/FO 2(3)/FO 99 NP "
    "SB2 SB3 SBH CS2(26) CS3(25) PO1(13) PO2(E4) PO3(15) POCS2(136) WP PB BK DI W/SF s8 ?"
).split() + [" K", None]
ADVANCES = "B-1 B-2 B-H BX2(84) 1-2 1-3 1-H 1X2(4) 1-1 2-3 2-H(UR) 2XH(72) 2-1 3-H 3XH(12) 3-9 x1-2".split()
PITCHES = [
    "X",
    "CX",
    "BBBB",
    "CSFFFBS",
    "B*B1.>CX",
    "IIII",
    "bcx",
    "..",
    "UUKÖX",
    "BCBSBFTLH",
    "BBBBBBCCCC",
    None,
]
COMMENTS = [
    "rain, then sun",
    ' said "no", twice ',
    "加油 ⚾",
    "UMPCHANGE",
    "talk of an umpchange",
    "umpchange,4,umphome,u3",
    "umpchange,5,umphome,u4,heat,,",
    "umpchange,,umphome,",
    "umpchange, 7.5 ,ump1b,u5",
    "ej,p1,P,u1,words, more words",
    "ej,p2,,",
    "long " * 4000,
    None,
]


def write_edge_case_tables(data_dir, seed=1):
    """Write all input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        staged_records=_generate_staged_records(rng),
        log_lines=_generate_log_lines(rng),
        log_files=_generate_log_files(rng),
        log_archives=_generate_archives(rng),
        feed_lines=_generate_feed_lines(rng),
        players=_generate_player_register(rng),
    )


def _random_side(rng, home):
    return rng.choice(["x", None, " T ", "no"]) if rng.random() < 0.04 else str(home)


def _random_number(rng, value):
    return rng.choice(NUMBERS) if rng.random() < 0.04 else str(value)


def _random_lineup_entry(rng, tag, home, batting_order, position):
    name = rng.choice(["Vale, Robin", "Robin Vale", "robin vale", "Röbin", None])
    return [
        tag,
        rng.choice(PLAYERS),
        name,
        _random_side(rng, home),
        _random_number(rng, batting_order),
        _random_number(rng, position),
    ]


def _random_non_play_record(rng):
    tag = rng.choice(
        [
            "sub",
            "sub",
            "com",
            "com",
            "com",
            "badj",
            "padj",
            "radj",
            "presadj",
            "ladj",
            "Play",
            None,
        ]
    )
    if tag == "sub":
        return _random_lineup_entry(
            rng,
            tag,
            rng.randrange(2),
            rng.randrange(11),
            rng.choice([1, 1, 1, 2, 6, 11, 12]),
        )
    if tag in ("com", "Play", None):
        return [tag, rng.choice(COMMENTS)]
    return [
        tag,
        rng.choice([*PLAYERS[:3], None, "umpchange,1,umphome,u9"]),
        rng.choice([*"LRLR123l4", None]),
    ]


def _generate_game(rng, game_id):
    yield ["id", game_id]
    if rng.random() < 0.9:
        for key in [
            *INFO_VALUES,
            *rng.choices(list(INFO_VALUES), k=4),
            *rng.choices(EDGE_CASE_KEYS, k=2),
        ]:
            yield ["info", key, rng.choice(INFO_VALUES.get(key, NUMBERS))]
    for home in range(2):
        for batting_order in range(1, rng.choice([10, 10, 10, 4])):
            yield _random_lineup_entry(rng, "start", home, batting_order, batting_order)
    for half_inning in range(rng.choice([0, 4, 6, 18])):
        for _ in range(rng.randint(1, 7)):
            while rng.random() < 0.35:
                yield _random_non_play_record(rng)
            event = rng.choice(EVENTS)
            advances = rng.choices(ADVANCES, k=rng.choice([0, 0, 1, 2, 3]))
            description = f"{event}.{';'.join(advances)}" if advances else event
            batter = rng.choice(PLAYERS[:3] * 2 + PLAYERS)
            count = rng.choice(["00", "01", "30", "32", "??", "1", None])
            inning = _random_number(rng, half_inning // 2 + 1)
            side = _random_side(rng, half_inning % 2)
            yield [
                "play",
                inning,
                side,
                batter,
                count,
                rng.choice(PITCHES),
                description,
            ]
    for _ in range(3):
        yield [
            "data",
            rng.choice(["er", "er", "ER", None]),
            rng.choice(PLAYERS),
            rng.choice(NUMBERS),
        ]


def _generate_complete_game(rng, game_id, season):
    header, *records = _generate_game(rng, game_id)
    yield from [
        header,
        ["info", "date", f"{season}-06-01"],
        ["info", "timeofgame", str(rng.randrange(1, 900))],
    ]
    yield from (
        ["start", "p1", None, home, batting_order, "2"]
        for home in "01"
        for batting_order in "123456789"
    )
    yield from [*records, ["play", "9", "1", "p1", None, None, "HR"]]


def _generate_staged_records(rng):
    games = [list(_generate_game(rng, f"G{number % 44}")) for number in range(48)]
    games += [
        [["id", game_id], *max(games, key=len)[1:-num_dropped]]
        for game_id, num_dropped in (("copy", 1), ("Copy", 2), ("é", 15))
    ]
    games += [
        list(_generate_complete_game(rng, f"C{number}", 2018 + number % 2))
        for number in range(6)
    ]
    rows, record_id = [], -500
    for game in games:
        record_id += rng.choice([0, 0, 1 << 40])
        for fields in game:
            record_id += rng.choice([1, 1, 1, 2, 100])
            rows.append((record_id, game[0][1], *(fields + [None] * 7)[:7]))
    return rng.sample(rows, len(rows))


def _generate_game_lines(rng, game_ids):
    def format_csv_field(field):
        if field is None:
            return rng.choice(["", "", '""'])
        should_quote = "," in field or '"' in field or rng.random() < 0.05
        return '"' + field.replace('"', '\\"') + '"' if should_quote else field

    if rng.random() < 0.3:
        yield from ["play,9,1,p1,00,X,63", "data,er,p1,2"]
    for game_id in game_ids:
        # Games with ID "same" use a fixed seed to produce exact duplicates.
        for fields in _generate_game(
            random.Random(3) if game_id == "same" else rng, game_id
        ):
            yield ",".join(map(format_csv_field, fields)) + (
                rng.choice([",,", ",extra"]) if len(fields) == 7 else ""
            )
            if rng.random() < 0.03:
                yield rng.choice(["", " \t", "\x1a"])
        if game_id != "same" and rng.random() < 0.5:
            yield rng.choice(['com,"torn, here', "idle,1", " id,G0", ",,,", "id"])


def _generate_paths(count):
    directories = [
        "events",
        "ngl_b",
        "events",
        "ngl_e",
        "allstar",
        "events/old",
        "Events",
        "events",
    ]
    return [
        f"{directories[number % len(directories)]}/{'aZé'[number % 3]}{number}.EV"
        for number in range(count)
    ]


def _random_game_ids(rng):
    return rng.choices(
        ["G1", "G2", "G3", "N1", "N2", "N3", "N4", "same", "same", None],
        k=rng.randrange(4),
    )


def _generate_log_lines(rng):
    rows = []
    for path in _generate_paths(16):
        line_no = rng.choice([0, -40])
        for line in _generate_game_lines(rng, _random_game_ids(rng)):
            rows.append((path, line_no, line))
            line_no += 1 << 34 if rng.random() < 0.02 else rng.choice([1, 1, 3])
    return rng.sample(rows, len(rows))


def _generate_file_content(rng):
    text = rng.choice(["\n", "\r\n", "\r"]).join(
        _generate_game_lines(rng, _random_game_ids(rng))
    ) + rng.choice(["", "\n", "\n\x1a"])
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")


def _generate_log_files(rng):
    contents = [_generate_file_content(rng) for _ in range(10)] + [b""]
    timestamps = [datetime(2024, month, 1, tzinfo=UTC) for month in (5, 6, 7, 8)]
    return [
        (
            file_id,
            rng.choice(_generate_paths(12)),
            rng.choice(timestamps),
            rng.choice(contents),
        )
        for file_id in range(28)
    ]


def _generate_archives(rng):
    contents = [
        make_zip(
            *(
                (path, _generate_file_content(rng))
                for path in rng.choices(_generate_paths(9), k=4)
            )
        )
        for _ in range(4)
    ]
    contents += [contents[0], contents[1][:-30], b"<html>busy</html>", b"", make_zip()]
    contents.append(
        make_zip(
            ("events/", b""),
            ("/events/a", b"id,X"),
            ("events/../b", b"id,Y"),
            ("events/c", b""),
        )
    )
    return [
        (archive_id, "all.zip", datetime(2024, 1, 1, tzinfo=UTC), content)
        for archive_id, content in enumerate(contents)
    ]


def _generate_feed_lines(rng):
    rows = []
    for feed_id, seq in enumerate([0, 0, -3, 70, 1 << 40]):
        for line in _generate_game_lines(rng, [f"F{feed_id}", *_random_game_ids(rng)]):
            sent_at = datetime(2025, 5, 1, tzinfo=UTC) + timedelta(
                seconds=40 * len(rows)
            )
            delay = timedelta(
                microseconds=rng.choice(
                    [-(10**9), 1999, 600_000_999, 600_001_000, 10**11]
                )
            )
            row = (
                feed_id,
                seq,
                None if rng.random() < 0.1 else sent_at,
                sent_at + delay,
                line,
            )
            rows += [row] * rng.choices([0, 1, 2], [1, 20, 2])[0]
            seq += 1
    return rng.sample(rows, len(rows))


def _generate_player_register(rng):
    attribute_choices = [
        ["Vale", "Odüya", None],
        ["Kim"],
        [*"LRBBl?", None],
        [*"LRr", None],
    ]
    rows = [
        (
            player,
            *map(rng.choice, attribute_choices),
            datetime(2020 + revision, 1, 1, tzinfo=UTC),
        )
        for player in PLAYERS[:11]
        for revision in range(rng.randint(1, 3))
    ]
    return rows + rows[::3]
