"""Small synthetic input tables covering the edge cases that the jobs must handle."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from forewatch.plans.common import FEATURES
from tests.support import write_table

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]

# Asset id -> (start time, number of readings, sampling interval).
SERIES = {
    1: (datetime(2024, 3, 3, 20), 400, MINUTE),
    2: (datetime(2024, 3, 10, 0, 30), 90, 2 * MINUTE),
    -3: (datetime(1969, 12, 31, 23, 30, 0, 7), 60, MINUTE),
    4: (datetime(2024, 3, 3), 40, HOUR),
    5: (datetime(2024, 3, 4), 39, MINUTE),
    6: (datetime(2024, 3, 4), 30, TICK),
    0: (datetime(2024, 3, 4), 1, MINUTE),
}

# Synthetic CSV lines, most of them deliberately malformed.
CSV_LINES = [
    "timestamp,sensor_a,sensor_b,sensor_c,sensor_d,incident",
    "2024-03-10 02:30:00,1.5,-2,3e2,4E-1,1",
    "2024-02-29 23:59:59,,NaN,-INF,1e999,0\r",
    "2024-02-29 23:59:59,1,2,3,4,0\r\r",
    "2024-02-29 23:59:59,1,2,3,4,0\n",
    "2023-02-29 00:00:00,1,2,3,4,0",
    "2024-03-01 24:00:00,1,2,3,4,0",
    "2024-03-01 23:59:60,1,2,3,4,0",
    "2024-3-01 06:30:00,1,2,3,4,0",
    "2024-03-01T06:30:00,1,2,3,4,0",
    "0000-01-01 00:00:00,1,2,3,4,0",
    "1500-03-01 00:00:00,1,2,3,4,0",
    "2024-03-01 06:30:00,+1,2,3,4,0",
    "2024-03-01 06:30:00,1.,2,3,4,0",
    "2024-03-01 06:30:00,.5,2,3,4,0",
    "2024-03-01 06:30:00,1d,2,3,4,0",
    "2024-03-01 06:30:00, 1,2,3,4,0",
    "2024-03-01 06:30:00,١,2,3,4,0",
    "2024-03-01 06:30:00,1,2,3,4,2",
    "2024-03-01 06:30:00,1,2,3,4,",
    "2024-03-01 06:30:00,1,5,2,3,4,0",
    "# a comment",
    ",,,,,",
    "\r",
    "",
    None,
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all standard tables with their rows in random order."""
    rng = random.Random(seed)
    tables = {
        "readings": _generate_readings(rng),
        "score_log": _generate_score_log(rng),
        "incident_tickets": _tickets(rng),
        "logger_samples": _generate_samples(rng),
        "events": _generate_events(rng),
        "export_lines": [
            (n, "upload.csv", n + 1, 1, line) for n, line in enumerate(CSV_LINES * 2)
        ],
        "assets": [
            (1, "one", " Pump ", "ÉCOLE"),
            (2, "two", "pump", " école"),
            (4, "four", "", None),
            (9, "silent", None, "  "),
        ],
        "logger_runs": [
            (1, 1, datetime(2024, 3, 10, 1, 0, 0, 250), " 30S "),
            (2, None, None, None),
            (3, 1, datetime(2024, 3, 1), "0min"),
            (4, 1, datetime(2024, 3, 1), "12345s"),
            (5, 1, datetime(1969, 12, 31), "0002h"),
        ],
        "logger_intervals": [
            *[
                (1, 1, 2),
                (1, 70, 90),
                (1, 70, 90),
                (1, 75, 80),
                (1, 90, 91),
                (1, 160, 900),
            ],
            *[
                (2, -7, 3),
                (2, 20, 20),
                (2, 30, 25),
                (2, None, 9),
                (2, 12, None),
                (2, 28, 29),
            ],
            *[(5, -9, -2), (6, 2, 4), (7, 0, 5)],
        ],
        "model_terms": [
            ("intercept", 0.0, 0.0, 1.0, -1.0),
            *(
                (
                    name,
                    rng.random(),
                    rng.random(),
                    rng.choice([0.0, 2.0]),
                    rng.gauss(0, 0.3),
                )
                for name in FEATURES[1:]
            ),
        ],
        "alert_policies": [
            (1, "usual", 0.5, 0.8, 20, 1),
            (2, "twin", 0.5, 1.0, 0, 0),
            (3, "strict", 1.0, 0.1, 1, 2_000_000_000),
            (4, "percent", 65.0, 90.0, -1, 1),
            (5, "zero", 0.0, 0.0, 5, 0),
            (6, None, None, None, None, 1),
            (7, "broken", math.nan, math.nan, 1, None),
        ],
        "drifting_readings": _generate_drifting_readings(random.Random(seed)),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))


def _value(rng: random.Random, mean: float = 0.0) -> float | None:
    draw = rng.random()
    if draw < 0.008:
        return rng.choice(INVALID_VALUES)
    return round(rng.gauss(mean, 30 if draw < 0.02 else 1), 2)


def _random_delay(rng: random.Random) -> timedelta:
    rare_delays = [HOUR, HOUR + TICK, 20 * MINUTE, 3 * HOUR, -2 * HOUR]
    return rng.choices([TICK, *rare_delays], [300, 6, 6, 6, 6, 1])[0]


def _assign_ids_and_add_duplicates(
    rng: random.Random, rows: list[tuple]
) -> list[tuple]:
    """Assign ids by arrival time (the last field), then add duplicates, including one hot key."""
    numbered = [
        (n, *row) for n, row in enumerate(sorted(rows, key=lambda row: row[-1]))
    ]
    return numbered + rng.sample(numbered, 25) + [numbered[len(numbered) // 2]] * 200


def _generate_drifting_readings(rng: random.Random) -> list[tuple]:
    """Generate large, slight and zero drift, including series near the minimum length to split."""
    start = datetime(2024, 3, 9, 23)
    rows = [(1, None, 1.0, 2.0, 3.0, 4.0, 1, start)]
    for asset, length in {1: 700, 2: 260, 3: 62, 4: 59, 5: 1}.items():
        for n in range(length):
            time = start + n * MINUTE
            has_drifted = n >= length / 2
            phase = n % 170
            for _ in range(2 if rng.random() < 0.04 else 1):
                a = _value(rng, 5 * has_drifted + 0.3 * max(phase - 140, 0))
                c = _value(rng, 1e5 - 9 * has_drifted)
                d = None if asset == 2 else _value(rng)
                flag = rng.choice([1, 2] if phase > 164 else [0] * 20 + [None, -1])
                rows.append(
                    (asset, time, a, 0.1, c, d, flag, time + _random_delay(rng))
                )
    return _assign_ids_and_add_duplicates(rng, rows)


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = [
        (asset, None, 1.0, 2.0, 3.0, 4.0, 1, datetime(2024, 3, 4))
        for asset in (1, 1, 7)
    ]
    for asset, (start, length, step) in SERIES.items():
        for n in range(length):
            time = start + n * step + (3 * HOUR if n > 300 else timedelta())
            is_incident = n % 45 >= 41 or n == 0
            for _ in range(2 if rng.random() < 0.04 else 1):
                a, b, c, d = (_value(rng, 1.5 * (n % 45 > 30)) for _ in range(4))
                b = 0.1 if asset == 2 or 100 <= n < 140 else b
                c = rng.choice([0.0, -0.0]) if 20 <= n < 26 else c
                d = None if asset == -3 or n < 5 else d
                flag = rng.choice([1, 1, 2] if is_incident else [0] * 20 + [None, -1])
                rows.append((asset, time, a, b, c, d, flag, time + _random_delay(rng)))
    return _assign_ids_and_add_duplicates(rng, rows)


def _generate_score_log(rng: random.Random) -> list[tuple]:
    models = {
        "coarse": lambda label: min(1.0, rng.randint(0, 8) / 10 + 0.25 * label),
        "Coarse": lambda label: rng.random() ** (3 - 2 * label),
        "crowded": lambda label: 0.3 + 1e-9 * (rng.random() + label / 2),
    }
    rows = []
    for asset in (1, 2, -3):
        start, length, step = SERIES[asset]
        for n in range(0, length + 6, 2):
            time, label = start + n * step + TICK * (n % 3), int(n % 45 > 30)
            for name in [*models, rng.choice(list(models))][: rng.choice([1, 3, 3, 4])]:
                invalid_score = rng.choice([*INVALID_VALUES, -1.0, 99.0])
                score = invalid_score if rng.random() < 0.04 else models[name](label)
                logged_label = rng.choices([label, None, -1], [20, 3, 1])[0]
                rows.append(
                    (name, asset, time, score, logged_label, time + _random_delay(rng))
                )
            if n < 12:
                rows.append(("never_right", asset, time, 0.0, 0, time))
                rows.append(("always_right", asset, time, 1.0, 1, time))
                rows.append(("always_broken", asset, time, None, 1, time))
    return _assign_ids_and_add_duplicates(rng, rows)


def _tickets(rng: random.Random) -> list[tuple]:
    spans = [
        (None, SERIES[1][0], None),
        (1, None, SERIES[1][0]),
        (9, SERIES[1][0], None),
    ]
    for asset in [1] * 25 + [2, 2, -3, -3, -3]:
        series_start, length, step = SERIES[asset]
        start = series_start + rng.randrange(0, length, 6) * step
        end = rng.choice(
            [None, *(start + n * step for n in (-5, 0, 1, 7, 40, 90, 200))]
        )
        spans += [(asset, start, end)] * rng.choice([1, 1, 2])
    ids = rng.sample(range(100), len(spans))
    return [(ticket_id, *span, "minor", None) for ticket_id, span in zip(ids, spans)]


def _generate_samples(rng: random.Random) -> list[tuple]:
    rows = [
        (run, n, *(_value(rng) for _ in range(4)))
        for run, length in {1: 200, 2: 35, 3: 5, 4: 5, 5: 6, 6: 6}.items()
        for n in range(-3 if run == 5 else 0, length)
        if rng.random() < 0.9
    ]
    return rows + rng.sample(rows, 20)


def _generate_events(rng: random.Random) -> list[tuple]:
    times = [datetime(2024, 1, 1) + n * timedelta(seconds=1.7) for n in range(60)]
    rows = [
        (
            rng.randrange(8),
            rng.choice([*times, None]),
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice(["error", "Error", "view", None]),
            rng.choices(
                [rng.choice(INVALID_VALUES), 200.0, rng.uniform(0, 220)], [1, 4, 40]
            )[0],
            None,
        )
        for _ in range(300)
    ]
    return (
        rows
        + rng.sample(rows, 10)
        + [(3, datetime(2024, 1, 1), 1, "view", 7.0, None)] * 120
    )
