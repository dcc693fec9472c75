"""Small synthetic input tables covering the edge cases that the inputs may contain."""

import math
import random
from datetime import timedelta
from pathlib import Path

from placewise.schema import (
    BIGINT,
    DOUBLE,
    INT,
    LABEL,
    LABELLED_PLAYERS_SCHEMA,
    TEXT,
    struct,
)
from tests.support import FEED_START, write_input_tables, player, write_rows

MODES = (
    *("solo", "duo", "squad", "solo-fpp", "duo-fpp", "squad-fpp") * 2,
    "normal-duo-squad",
    "crashfpp",
    "Squad-FPP",
    " duo",
    "",
    'flare "é, 컵" 🏁',
)
LEAGUE_SCHEMA = struct(
    club=TEXT, gf=INT, ga=INT, league_id=BIGINT, season=INT, played=INT, points=INT
)
ORDERS_SCHEMA = struct(o_orderkey=BIGINT, o_custkey=BIGINT)
LINE_ITEMS_SCHEMA = struct(l_orderkey=BIGINT, l_extendedprice=DOUBLE)


def write_edge_case_tables(folder: Path) -> str:
    """Write all input tables to ``folder`` and return its path."""
    rng = random.Random(5)
    training_rows = _generate_players(rng, "t")
    scoring_rows = _generate_players(rng, "s")
    submission_players = scoring_rows[5:] + scoring_rows[:2] * 3
    template = [
        {"player_id": row["player_id"], LABEL: 1.0} for row in submission_players
    ]
    template.append({"player_id": "unknown", LABEL: None})
    _write_other_hierarchies(rng, folder)
    return write_input_tables(
        folder,
        train_players=training_rows,
        score_players=scoring_rows,
        submission_template=template,
        player_feed=_generate_feed(rng, training_rows),
        player_csv_lines=_generate_csv_lines(rng, training_rows),
    )


def _generate_player(rng: random.Random, player_id: str, **overrides) -> dict:
    """Generate a player with low-cardinality values to force ties, and decimals inexact as doubles."""
    choice = rng.choice
    small_count_columns = (
        "assists",
        "dbnos",
        "headshot_kills",
        "heals",
        "kill_streaks",
        "revives",
    )
    values = {name: choice([0, 0, 1, 2, 3]) for name in small_count_columns} | {
        "boosts": choice([0, 1, 8, 10] * 8 + [23]),
        "kills": choice([0, 0, 1, 2, 3, 6] * 6 + [16]),
        "kill_place": rng.randint(1, 50),
        "damage_dealt": choice([0.1, 0.2, 0.15, 0.3, 302.0, 779.0] * 4 + [0.0]),
        "longest_kill": choice([0.0, 53.0, 239.0, 0.7, 0.1] * 6 + [500.0, 500.25]),
        "walk_distance": choice([0.0, 1.1, 2.2, 3.3, 1500.0, 4000.0]),
        "ride_distance": choice([0.0, 0.0, 700.7]),
        "road_kills": choice([0] * 30 + [1]),
        "team_kills": choice([0, 0, 0, 1]),
        "vehicle_destroys": choice([0, 0, 1, 2]),
        "weapons_acquired": choice([0, 1, 5, 30] * 8 + [31]),
        "kill_points": choice([0, 1000, 1000, 1250]),
        "win_points": choice([0, 1500, 1533]),
        "rank_points": choice([-1, 0, 1499, 1500, 1720]),
        LABEL: choice(
            [0.0, 0.02, 0.0635, 0.19, 0.9143, 0.95, 1.0, round(rng.random(), 4)]
        ),
    }
    return player(player_id, **values | overrides)


def _generate_match_attributes(rng: random.Random, num_players: int) -> dict:
    num_teams = rng.choice([2, num_players // 4, num_players // 2, num_players, 27])
    return {
        "match_type": rng.choice(MODES),
        "match_duration": rng.choice([1624, 1625, 1900]),
        "num_groups": num_teams,
        "max_place": num_teams + rng.choice([0, 0, 6, 7]),
    }


def _generate_players(rng: random.Random, prefix: str) -> list[dict]:
    """Generate players with varied match sizes, a skewed match and team, nulls and duplicates."""
    rows = []
    for match, num_players in enumerate(
        [1, 2, 3, 4, 7, 9, 12, 12, 14, 14, 20, 30, 40, 40, 60]
    ):
        match_attributes = _generate_match_attributes(rng, num_players) | {
            "match_id": f"{prefix}-match-{match}"
        }
        if num_players == 12:
            match_attributes |= {"match_type": "squad", "num_groups": 27}
        for _ in range(num_players):
            team = f"team-{match + rng.randrange(num_players // 2 + 1)}"
            rows.append(
                _generate_player(
                    rng, f"{prefix}{len(rows)}", group_id=team, **match_attributes
                )
            )
    for _ in range(200):
        team = rng.choice(["giant", f"lost-{rng.randrange(40)}"])
        match_attributes = _generate_match_attributes(rng, 90) | {
            "match_id": "misfiled",
            "group_id": team,
        }
        rows.append(_generate_player(rng, f"{prefix}{len(rows)}", **match_attributes))

    for field in LABELLED_PLAYERS_SCHEMA.fields[1:]:
        for missing_value in [None, math.nan if field.dataType == DOUBLE else None]:
            rng.choice(rows)[field.name] = missing_value
    rows.append(
        dict.fromkeys(LABELLED_PLAYERS_SCHEMA.names) | {"player_id": f"{prefix}-blank"}
    )
    rows.append(
        player(f"{prefix}-unmeasured", match_id="misfiled", damage_dealt=math.nan)
    )
    rows.append(
        player(f"{prefix}-huge", match_id="misfiled", boosts=2**31 - 1, heals=2**31 - 1)
    )
    int_columns = [
        field.name for field in LABELLED_PLAYERS_SCHEMA if field.dataType == INT
    ]
    for extreme, repeats in ((-(2**31), 2), (2**31 - 1, 1)):
        for match in ("misfiled", f"{prefix}-match-11") * repeats:
            all_extremes = dict.fromkeys(int_columns, extreme)
            non_outlier_extremes = {
                name: extreme for name in ("assists", "rank_points", "max_place")
            }
            for values in (
                all_extremes,
                non_outlier_extremes | {"num_groups": -extreme - 1},
            ):
                rows.append(player(f"{prefix}{len(rows)}", match_id=match, **values))
    rows += [player("00123", match_id="copied")] * 70 + rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, training_rows: list[dict]) -> list[dict]:
    """Generate several versions per player, with tied or out-of-order timestamps and duplicates."""
    base_rows = rng.sample(training_rows, 30) + _generate_players(rng, "f")[:90]
    delivery_ids = rng.sample(range(10_000), 300)
    rows = []
    for delivery_id in delivery_ids:
        ended_at = FEED_START + timedelta(
            days=rng.randrange(3), hours=rng.choice([0, 23])
        )
        correction = rng.choice(
            [
                {},
                {"kills": 0},
                {LABEL: None},
                {"match_id": "misfiled"},
                {"damage_dealt": 0.25},
            ]
        )
        timestamps = {
            "received_at": ended_at
            + timedelta(seconds=rng.choice([0, 3600, 3601, 300_000])),
            "ended_at": rng.choice([ended_at] * 20 + [None]),
        }
        rows.append(
            rng.choice(base_rows)
            | correction
            | timestamps
            | {"delivery_id": delivery_id}
        )
    return rows + rng.sample(rows, 30)


def _generate_csv_lines(rng: random.Random, training_rows: list[dict]) -> list[dict]:
    """Generate CSV exports with inconsistent headers and deliberately malformed lines."""
    columns = LABELLED_PLAYERS_SCHEMA.names
    headers = {
        "plain.csv": columns,
        "shuffled.csv": rng.sample(columns, len(columns)),
        "unlabelled.csv": ["row_index", *columns[:-1]],
        "misnamed.csv": [name.upper() if name == "kills" else name for name in columns],
        "headless.csv": columns,
    }
    edge_case_fields = (
        "",
        "NA",
        "NaN",
        '""',
        "3.0",
        "3.5",
        '"7"',
        " 1",
        "1e3",
        "-0",
        "2147483648",
        '"x',
    )

    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value).replace("nan", "NaN")
        needs_quotes = '"' in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    rows = []
    for file_name, header in headers.items():
        lines = [
            "\N{ZERO WIDTH NO-BREAK SPACE}"
            + ",".join(map(format_csv_field, header))
            + "\r"
        ]
        for source_row in rng.sample(
            training_rows, 120 if file_name == "plain.csv" else 30
        ):
            fields = [format_csv_field(source_row.get(name, 7)) for name in header]
            for _ in range(rng.choice([0, 1, 2])):
                fields[rng.randrange(len(fields))] = rng.choice(edge_case_fields)
            lines.append(",".join(fields) + rng.choice(["", "", "", "", "\r", ","]))
        lines += [
            "",
            "\r",
            " ",
            lines[1],
            lines[1][:20],
            ",".join(header),
            "," * (len(header) - 1),
        ]
        numbered_lines = list(enumerate(lines, start=1))[file_name == "headless.csv" :]
        rows += [
            {"file_name": file_name, "line_no": n, "line_text": text}
            for n, text in numbered_lines
        ]
    return rows + [{"file_name": "only_header.csv", "line_no": 1, "line_text": "a,,NA"}]


def _write_other_hierarchies(rng: random.Random, folder: Path) -> None:
    def randomly_nullify(value: object) -> object:
        return None if rng.random() < 0.08 else value

    clubs = [
        {
            name: randomly_nullify(rng.randrange(80))
            for name in ("gf", "ga", "played", "points")
        }
        | {
            "club": "Rovers",
            "league_id": randomly_nullify(n % 7),
            "season": randomly_nullify(2010 + n % 3),
        }
        for n in range(150)
    ]
    clubs += [
        dict.fromkeys(LEAGUE_SCHEMA.names, 0) | {"club": "Unplayed", "league_id": 99}
    ] * 4
    write_rows(folder / "league_standings.parquet", clubs, LEAGUE_SCHEMA)

    orders = [
        {"o_orderkey": n, "o_custkey": randomly_nullify(n % 2 and n % 9)}
        for n in range(120)
    ]
    prices = (0.1, 0.2, 0.15, 0.3, 0.0, None, math.nan, math.inf)
    line_items = [
        {"l_orderkey": rng.randrange(130), "l_extendedprice": rng.choice(prices)}
        for _ in range(300)
    ]
    write_rows(folder / "orders.parquet", orders, ORDERS_SCHEMA)
    write_rows(folder / "lineitem.parquet", line_items, LINE_ITEMS_SCHEMA)
