"""Small raw tables with a high rate of every kind of data quality issue. All names, values and errors are synthetic."""

from datetime import datetime, timedelta
from itertools import count
from random import Random

from tests.support import CSV_HEADER, csv_line, update_row, upload_row

SPECIES_LIST = {
    "Giant Kelp": 2006,
    "Feather Boa Kelp": 2018,
    "Southern Sea Palm (<30)": 2006,
    "Southern Sea Palm (>30)": 2006,
    "No Blade Kelp": 2018,
    "Torn Kelp": 2018,
    "Horn Weed": 2012,
    "Wire Weed": 2012,
    "Quill Weed": 2024,
}

# The last two names sort differently by code point than by UTF-16 code unit.
_SITES = [
    "Cove",
    "COVE",
    "cove\u00a0",
    "Long  Reef",
    "Long Reef",
    'Bahía "Sur", Norte',
    "BAHÍA",
    "Bahía",
    "Ledge",
]
_SITES += [
    "Point",
    "Shoal",
    "back\\slash",
    "",
    "NA ",
    "remark " * 90,
    "Ａ Rock",
    "\U0001f30a Rock",
]
_POSITIONS = [
    (37.83, -122.5),
    (34.45, -120.5),
    (34.451, -120.501),
    (34.453, -120.502),
    (33.25, -118.45),
]
_POSITIONS += [(41.0, -124.25)]
_YEARS = [2005, 2011, 2017, 2018, 2019, 2021, 2023, 2024, 2025, 2025, 2025, 2026]
_MALFORMED_CLASSCODES = [
    " Giant Kelp",
    "Giant Kelp\t",
    "\u00a0Giant Kelp\u2003",
    "giant kelp",
    "Gaint Kelp",
    "Giant  Kelp",
]
_MALFORMED_CLASSCODES += [
    "\u200bGiant Kelp",
    "No Blade Kelp ",
    "Southern Sea Palm",
    "Southern Sea Palm (30)",
    "Wire Wéed",
]
_MALFORMED_CLASSCODES += [
    "\x85Southern Sea Palm (>30)",
    "Feather Boa Kelp\u3000",
    "",
    " ",
    "ab " * 700,
]
_EDGE_CASE_DATES = [
    "2025-6-4",
    "6/4/2025",
    "2025-06-32",
    "2025",
    "2025-02-29",
    " 2025-06-04",
    "2025-06-04T10",
    "",
    "2024-06-04",
]
_EDGE_CASE_VALUES = {
    "site": [],
    "latitude": [36.123456789, 90.0, -33.0],
    "longitude": [120.5, -180.0, 179.9999],
    "survey_year": [20250, -1, 2025],
    "survey_date": _EDGE_CASE_DATES,
    "depth_ft": [-4.0, 0.0, 29.5, 300.0],
    "transect": [0, 7, 63, 65, -1],
    "classcode": _MALFORMED_CLASSCODES,
    "amount": [-1, 0, 2],
    "stipes": [-2, 0, 3, 900],
    "distance": [0.0, -5.0, 3.0, 12.5, 300.0],
}
_EDGE_CASE_NUMBERS = [
    "NA",
    "",
    " 7 ",
    "2.5",
    ">50",
    "1d",
    "12,5",
    "nan",
    "inf",
    "1e1",
    "+3",
    ".5",
    "5.",
    "\t4",
    "1e999",
    "٣",
]
_EDGE_CASE_CSV_LINES = [
    "",
    " ",
    CSV_HEADER,
    "# cut short by swell",
    ",,,,,,,,,,",
    '"',
    "\r",
    'a,"b""",c',
]


def _generate_survey(rng: Random, site: str, year: int, month_day: str) -> list[dict]:
    latitude, longitude = _POSITIONS[_SITES.index(site) % len(_POSITIONS)]
    rows = []
    for transect in rng.sample(range(1, 7), rng.randint(1, 5)):
        base_row = {
            "site": site,
            "latitude": None if site == "Shoal" else latitude,
            "longitude": longitude,
        }
        base_row |= {"survey_year": year, "survey_date": f"{year}-{month_day}"}
        base_row |= {"depth_ft": 10.0 * transect, "transect": transect}
        codes = rng.sample(list(SPECIES_LIST), rng.randint(1, 4)) + [
            "Giant Kelp"
        ] * rng.choice([0, 0, 2, 7])
        for code in ["No Blade Kelp"] if site == "Ledge" else codes:
            is_canopy_kelp = code in ("Giant Kelp", "Feather Boa Kelp")
            amount, stipes = (
                (1, rng.randint(1, 9)) if is_canopy_kelp else (rng.randint(0, 40), None)
            )
            distance = rng.choice([30.0, 30.0, 30.0, 7.0, 16.0])
            rows.append(
                base_row
                | {
                    "classcode": code,
                    "amount": amount,
                    "stipes": stipes,
                    "distance": distance,
                }
            )
    rows *= rng.choice([1] * 9 + [2])
    error_rates = {"latitude": 0.002, "longitude": 0.002, "classcode": 0.1}
    for column, values in _EDGE_CASE_VALUES.items():
        error_rate = error_rates.get(column, 0.03)
        rows = [
            (
                row | {column: rng.choice([None, *values])}
                if rng.random() < error_rate
                else row
            )
            for row in rows
        ]
    return rows


def _generate_random_survey(rng: Random, years: list[int] = _YEARS) -> list[dict]:
    return _generate_survey(
        rng,
        rng.choice(_SITES),
        rng.choice(years),
        rng.choice(["06-04", "06-04", "10-12"]),
    )


def _generate_sheet_rows(rng: Random, num_surveys: int) -> list[dict]:
    rows = [row for _ in range(num_surveys) for row in _generate_random_survey(rng)]
    rows += [dict.fromkeys(rows[0])] * 2 + rng.sample(rows, len(rows) // 30)
    return rng.sample(rows, len(rows))


def _stringify_measurements(rng: Random, row: dict) -> dict:
    def to_raw_string(value) -> str | None:
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.2
            else None if value is None else str(value)
        )

    return row | {
        column: to_raw_string(row[column])
        for column in ("amount", "stipes", "distance")
    }


def _updates(rng: Random) -> list[dict]:
    rows, row_ids = [], count()
    for batch_id in range(60):
        batch_metadata = {
            "received_at": datetime(2026, 3, 1, 23, 30)
            + timedelta(hours=rng.randrange(200))
        }
        state = rng.choice(["CA", "CA", "CA", "CA", "OR", "WA", "BC"])
        surveys = (
            _generate_random_survey(rng, [2017, 2025, 2025, 2026])
            for _ in range(rng.randint(1, 2))
        )
        rows += [
            update_row(next(row_ids), batch_id, row | batch_metadata, state)
            for survey in surveys
            for row in survey
        ]
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _corrupt_line(rng: Random, line: str) -> str:
    offset = rng.randrange(len(line))
    return (
        line[:offset]
        + rng.choice(['"', ",", ".", " ", "x", "\\", "\r", "", "-"])
        + line[offset + rng.randint(0, 1) :]
    )


def _generate_uploads(rng: Random) -> list[dict]:
    uploads = [
        upload_row(0) | {"content": ""},
        upload_row(1),
        upload_row(2) | {"content": "\n" + csv_line(_generate_random_survey(rng)[0])},
    ]
    for upload_id in range(3, 50):
        lines = [
            csv_line(row) for row in _generate_random_survey(rng, [2017, 2025, 2025])
        ]
        lines = [
            _corrupt_line(rng, line) if rng.random() < 0.2 else line for line in lines
        ]
        if rng.random() < 0.5:
            lines = [line.replace('"', "") for line in lines]
        lines.insert(rng.randint(0, len(lines)), rng.choice(_EDGE_CASE_CSV_LINES))
        upload = upload_row(
            upload_id, *lines, state=rng.choice(["CA", "CA", "CA", "OR", "WA", "ca"])
        )
        content = (
            rng.choice(["", "\ufeff"]) + upload["content"] + rng.choice(["", "\n"])
        )
        uploads.append(
            upload | {"content": content.replace("\n", rng.choice(["\n", "\r\n"]))}
        )
    return uploads + rng.sample(uploads, 6)


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    states = ["CA", "CA", "CA", "OR", "WA", None]
    invertebrate_codes = [
        "Violet Urchin",
        "Ember Urchin ",
        "violet urchin",
        "Web Star",
        "No Blade Kelp",
        None,
    ]
    fish_codes = ["Reef Perch", " Reef Perch\t", "reef perch", "Dusk Bass", None]
    sizes = [5, 10, 10, 12, 450, 0, -5, None]
    return {
        "algae_ca": _generate_sheet_rows(rng, 150),
        "algae_or": _generate_sheet_rows(rng, 50),
        "algae_wa": _generate_sheet_rows(rng, 20),
        "algae_baja": [
            _stringify_measurements(rng, row) for row in _generate_sheet_rows(rng, 40)
        ],
        "invert_counts": [
            row
            | {"state": rng.choice(states), "classcode": rng.choice(invertebrate_codes)}
            for row in _generate_sheet_rows(rng, 40)
        ],
        "algae_updates": _updates(rng),
        "algae_uploads": _generate_uploads(rng),
        "indicator_species": [
            {"classcode": code, "first_year": year}
            for code, year in SPECIES_LIST.items()
        ],
        "fish_counts": [
            row
            | {
                "state": rng.choice(states),
                "classcode": rng.choice(fish_codes),
                "size_cm": rng.choice(sizes),
            }
            for row in _generate_sheet_rows(rng, 150)
        ],
    }
