"""Small synthetic input tables with nulls, duplicates, ties and inconsistent values."""

import random
from datetime import date, timedelta

from ridetally.schemas import CODES, COUNTS, READINGS
from tests.support import HEADER, correction, csv_line, csv_text, feed, hour, upload

NAN = float("nan")
# Stations with identical feeds, so that every ranking between them is a tie.
IDENTICAL_STATION_IDS = (11, 12, 13, 14)

# Date ranges covering both year ends, a leap day and a daylight saving time transition.
START_DATES = ("2011-01-01", "2011-03-05", "2011-12-26", "2012-02-27", "2012-12-22")
DAYS = [
    date.fromisoformat(start) + timedelta(n) for start in START_DATES for n in range(10)
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "rentals": _rentals(rng),
        "uploads": _uploads(rng),
        "corrections": _corrections(rng),
        "stations": _stations(),
        "cities": [
            {"city_id": 1, "city_name": "Åby", "area_name": None},
            {"city_id": 2, "city_name": "Åby", "area_name": "North"},
            {"city_id": 50, "city_name": "Nowhere", "area_name": "North"},
        ],
    }


def _random_hour(
    rng: random.Random, day: date | None, hr: int | None, station_id: int
) -> dict:
    casual = rng.randrange(4)
    registered = rng.choice([*range(6)] * 8 + [90])
    row = hour(
        day,
        hr,
        station_id,
        casual=casual,
        registered=registered,
        cnt=casual + registered,
    )
    row.update({name: rng.randrange(-1, 22) / 20 for name in READINGS})
    row.update(
        weathersit=rng.choice([1, 1, 1, 2, 2, 3, 4]), holiday=int(rng.random() < 0.15)
    )
    row["received_at"] += timedelta(
        hours=rng.choice([0, 0, 0, -3, 0.5, 24, 48, 63, 168, 900])
    )
    bad_values = {
        **dict.fromkeys(READINGS, [None, NAN]),
        **dict.fromkeys(COUNTS, [None, -1]),
        **dict.fromkeys(
            ("season", "mnth", "weekday", "weathersit", "holiday"), [-1, 0, 6, 13]
        ),
    }
    row.update(
        {
            name: rng.choice(options)
            for name, options in bad_values.items()
            if rng.random() < 0.06
        }
    )
    return row


def _rentals(rng: random.Random) -> list[dict]:
    rows = [
        _random_hour(rng, day, hr, station_id)
        for station_id, density in {1: 0.8, 2: 0.5, 3: 0.3, 4: 0.1, 5: 0.3}.items()
        for day in [*DAYS, None]
        for hr in range(-1, 25)
        if rng.random() < density
    ]
    duplicates = rng.sample(rows, 200) + [rows[0]] * 300
    rows += [
        _random_hour(rng, row["dteday"], row["hr"], row["station_id"])
        for row in duplicates
    ]
    for row in rows:
        if row["station_id"] == 3:
            row["city_id"] = rng.choice([1, 2])
        if row["station_id"] == 5 and rng.random() < 0.2:
            row[rng.choice(CODES)] = None
    null_fields = dict.fromkeys((*CODES, *READINGS, *COUNTS))
    rows += [
        *(hour(None, hr, 6, city_id=3) for hr in range(3)),
        *(
            hour(day, 9, 7, city_id=4)
            for day in ("1900-01-01", "2010-12-31", "2011-01-01")
        ),
        *(
            hour(day, 9, 8, city_id=4)
            for day in ("2012-12-31", "2013-01-01", "2150-06-01")
        ),
        *(
            hour(day, 8, 9, city_id=5, casual=0, registered=0, cnt=0)
            for day in DAYS[:12]
        ),
        {**hour("2011-05-05", 1, 10, city_id=6), **null_fields},
        *(
            hour(day, 17, station_id, city_id=7, temp=0.1)
            for day in DAYS[:9]
            for station_id in IDENTICAL_STATION_IDS
        ),
        *(
            hour(DAYS[n], hr, 15, hum=0.0, temp=n / 9)
            for n in (0, 1, 3)
            for hr in range(12)
        ),
    ]
    rng.shuffle(rows)
    return feed(*rows)


def _uploads(rng: random.Random) -> list[dict]:
    def make_random_csv(day: date) -> str:
        days = [day] * 9 + [None]
        rows = [
            _random_hour(rng, rng.choice(days), rng.randrange(25), 0) for _ in range(15)
        ]
        return csv_text(*rows).replace("nan", "")

    valid_line = csv_line(hour())
    # The malformed files are deliberately corrupted for the test.
    invalid_headers = (HEADER + ",", HEADER + ",cnt", HEADER[:-4], HEADER.upper())
    replacements = ((",", ";"), ("hr,", " hr,"), ("yr,mnth", '"yr,mnth"'))
    malformed_lines = (" ", "junk", valid_line + ",1", valid_line[:-3], "," * 16)
    texts = [
        None,
        "",
        "\r\n\n",
        HEADER,
        valid_line,
        f"\ufeff\r\n{HEADER}\r\n\r\n{valid_line}\r\n{csv_line(hour(hr=9))}",
        "\n".join(
            '"' + line.replace(",", '","') + '"' for line in (HEADER, valid_line)
        ),
        csv_text(hour(hum='""', cnt=None)),
        *(f"{header}\n{valid_line}" for header in invalid_headers),
        *(csv_text(hour()).replace(*replacement) for replacement in replacements),
        *(f"{HEADER}\n{valid_line}\n{line}\n{valid_line}" for line in malformed_lines),
        *(
            csv_text(hour(dteday=day))
            for day in ("2011-02-29", "2011-1-1", "2011-01-01 00:00:00")
        ),
        *(
            csv_text(hour(season=code))
            for code in ("1.5", " 1", "x", "99999999999", '"1', None)
        ),
        *(csv_text(hour(cnt=count)) for count in ("-", "1-2", "--1", "+1", "-0")),
        *(csv_text(hour(temp=reading)) for reading in ("1e-1", "NaN", "1.2.3", "-3")),
        csv_text(hour(None)),
        csv_text(hour("2013-01-01"), hour(season=None)),
        csv_text(hour(hr=20), hour(hr=20, season=None)),
        *(
            make_random_csv(rng.choice([*DAYS[:12], date(2012, 8, 1)]))
            for _ in range(30)
        ),
    ]
    texts += texts[-5:]
    rng.shuffle(texts)
    files = [
        upload(n, text, rng.choice([1, 4, 20])) for n, text in enumerate(texts, start=1)
    ]
    return [*files, upload(999, None, station_id=21)]


def _corrections(rng: random.Random) -> list[dict]:
    rows = [
        correction(
            correction_id,
            _random_hour(
                rng,
                rng.choice([*DAYS[:8], date(2012, 7, 4), None]),
                rng.choice([*range(6), None]),
                rng.choice([1, 4, 30]),
            ),
            issued_day=rng.randint(1, 3),
            withdrawn=rng.random() < 0.3,
        )
        for correction_id in range(200)
    ]
    rows += [
        correction(200, hour("2010-12-31", 9, 7), withdrawn=True),
        *rng.sample(rows, 30),
    ]
    rng.shuffle(rows)
    return rows


def _stations() -> list[dict]:
    stations = [
        (1, 1, " Pier ", 4, 10),
        (2, 1, None, 0, None),
        (3, 1, "Pier", None, 7),
        (4, 2, "Pier", 2, -5),
        (9, 5, "Idle", 3, 6),
        *(
            (station_id, 7, "Twin", 10, station_id)
            for station_id in IDENTICAL_STATION_IDS
        ),
        (40, 1, "Never heard", 5, 3),
    ]
    columns = ("station_id", "city_id", "station_name", "docks", "bikes")
    return [dict(zip(columns, station, strict=True)) for station in stations]
