"""Small edge-case feeds that exercise every rule. All data is synthetic, including the corrupted text.

Start times and durations are drawn from short lists, so calls often start simultaneously, run back to back, end on the
hour or arrive exactly at a deadline. Keys are skewed: one tower and one subscriber each have a third of the calls.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from callstrata.schemas import CALL_TEXT, GOLD
from callstrata.sources.feeds import FEED_SCHEMAS
from tests.support import make_arrow_table

FIRST_DAY = datetime(2026, 2, 26)
DAYS = 16

TOWERS = [
    ("BS000001", "Plain Mast", "Arvenmoor", "Harbour", "3", "2020-01-01"),
    ("BS000002", 'Silo "B", east', "Arvenmoor", "Harbour", " 12 ", " 2020-02-29\t"),
    ("BS000003", "Back\\slash\\", "Belquay", None, "+2", "2021-02-29"),
    ("BS000004", " padded ", "Belquay", "Harbour", "0", "01/02/2020"),
    ("BS000005", "Мачта 📡", "Dovrenné", "Uplands", "-1", "2020"),
    ("BS000006", None, "Dovrenné", "Uplands", "4.5", None),
    ("BS000007", "#7", None, None, None, "0000-01-01"),
    ("BS000008", "", "ARVENMOOR", "Harbour", "99999999999", "2019-12-31"),
    ("BS000009", "Sends no causes", "Belquay ", "Harbour", "1", "2019-12-31"),
    ("bs000002", "Lower case twin", "Arvenmoor", "Old Town", "010", "2019-12-31"),
    ("BS000011", "Never called", "Cindrath", "Old Town", "10", "2019-12-31"),
]
UNKNOWN_TOWERS = [None, "bs000001", "Bs000002 ", "BS000050", "BS000051", "RETIRED"]
EDGE_CASE_DURATIONS = [
    None,
    "",
    "n/a",
    "NULL",
    "12.5",
    "3e2",
    "1,250",
    "１２０",
    "-1",
    "7201",
    "2147483648",
    " +060\t",
    "-0",
    "6\x01",
]
EDGE_CASE_START_TIMES = [
    None,
    "no clock",
    "2026",
    "2026-02-30 08:15:00",
    "2026-03-01 24:00:00",
    "0000-00-00 00:00:00",
    "01/03/2026 10:00:00",
    "2026-03-01T10:00:00",
    "\t2026-03-08 02:30:00 ",
]
EDGE_CASE_END_CAUSES = [
    None,
    "",
    "  ",
    " dropped ",
    "DROPPED\t",
    "DROPPED\xa0",
    "coupé",
    "trace: lost, retry",
]
INGESTION_DELAYS = [
    timedelta(hours=hours) for hours in (1, 1, 1, 1, 2, 4, -1, 6, 7, 30, 100)
]
INGESTION_DELAYS.append(timedelta(hours=4, microseconds=1))


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all five feeds, keyed by feed name."""
    rng = random.Random(seed)
    calls = _generate_calls(rng)
    return {
        "raw_towers": TOWERS,
        "raw_calls": calls,
        "tower_changes": _generate_tower_changes(rng),
        "call_lines": _generate_call_lines(rng, calls),
        "staged_lines": _generate_staged_lines(),
    }


def write_feeds(folder: Path, **rows: list[tuple]) -> str:
    """Write each feed to ``folder`` as Parquet and return the folder path. Omitted feeds are written empty."""
    for feed, schema in FEED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(feed, []), schema), folder / f"{feed}.parquet"
        )
    return str(folder)


def _generate_call(rng: random.Random, call_id: str | None) -> tuple:
    def maybe_replace(value, alternatives, probability=0.04):
        return rng.choice(alternatives) if rng.random() < probability else value

    hour = FIRST_DAY + timedelta(
        days=rng.randrange(DAYS), hours=rng.choice([0, 1, 2, 3, 9, 10, 17, 23])
    )
    start = hour + timedelta(
        seconds=rng.choice(
            [0, 0, 1, 60, 120, 121, 600, 601, 899, 900, 1800, 3000, 3540, 3599]
        )
    )
    subscriber = rng.randrange(30)
    home_tower = TOWERS[subscriber % 5 * 2 + rng.randrange(2)][0]
    tower = maybe_replace(maybe_replace(home_tower, ["BS000001"], 0.28), UNKNOWN_TOWERS)
    cause = maybe_replace(
        maybe_replace("NORMAL", ["BUSY", "NO_ANSWER"], 0.15),
        ["DROPPED"],
        0.3 if subscriber % 5 < 2 else 0.04,
    )
    ingested_at = hour + rng.choice(INGESTION_DELAYS)
    return (
        call_id,
        maybe_replace(
            maybe_replace(f"U{subscriber}", ["U0"], 0.33), [None, "", "u1", "U1 "]
        ),
        tower,
        maybe_replace(str(start), EDGE_CASE_START_TIMES),
        maybe_replace(
            str(rng.choice([0, 0, 1, 59, 60, 60, 120, 480, 600, 1800, 3600, 7200])),
            EDGE_CASE_DURATIONS,
        ),
        None if tower == "BS000009" else maybe_replace(cause, EDGE_CASE_END_CAUSES),
        maybe_replace(rng.choice(["MO", "MT"]), [None, "mo"]),
        maybe_replace(rng.choice(["3G", "4G", "5G"]), [None, "4g", "WIFI"]),
        f"calls/{ingested_at:%m%d}.csv",
        ingested_at,
    )


def _generate_calls(rng: random.Random) -> list[tuple]:
    ids = [f"{rng.choice(['k', 'K', 'ķ', '𝓀', 'ｋ'])}-{i}" for i in range(3000)]
    calls = [
        _generate_call(rng, call_id)
        for call_id in [*ids, *["k0-0"] * 900, *[None] * 40]
    ]
    for call in rng.sample(calls[:3000], 40):
        lineage = rng.choice(
            [call[8:], ("again.csv", call[9]), ("later.csv", call[9] + timedelta(9))]
        )
        calls.append((*call[:8], *lineage))
    for call in rng.sample(calls[:3000], 80):
        calls.append(
            (
                *_generate_call(rng, call[0])[:9],
                call[9] + timedelta(rng.choice([-1, 0, 0, 12])),
            )
        )
    # Hash collisions: records with different fields that concatenate to the same string.
    colliding_pairs = [
        [("DROPPED", None, "4G"), (None, "DROPPED", "4G")],
        [("a||b", "c", None), ("a", "b||c", None)],
    ]
    for i, pair in enumerate(colliding_pairs):
        common_fields = (f"twin-{i}", "U1", "BS000001", "2026-03-08 02:30:00", "60")
        calls += [
            (*common_fields, *fields, "twins.csv", datetime(2026, 3, 8, 2, 45))
            for fields in pair
        ]
    rng.shuffle(calls)
    return calls


def _generate_tower_changes(rng: random.Random) -> list[tuple]:
    changes = [(0, *TOWERS[1], FIRST_DAY)]
    for change_id in range(1, 90):
        tower = rng.choice(
            [*["BS000001"] * 3, "BS000003", "BS000007", "BS000050", "BS000060", None]
        )
        offset = timedelta(microseconds=rng.choice([0, 0, 1, 1_800_000_000]))
        changed_at = (
            FIRST_DAY
            + timedelta(days=rng.choice([1, 5, 10]), hours=rng.choice([2, 9]))
            + offset
        )
        capacity = rng.choice(["4", "4", " 04", "7", "7", "0", "tbd", None])
        city = rng.choice(["Arvenmoor", "Arvenmoor", None])
        changes.append((change_id, tower, None, city, None, capacity, None, changed_at))
    return changes + changes[::9]


def _generate_call_lines(
    rng: random.Random, existing_calls: list[tuple]
) -> list[tuple]:
    def to_csv_line(call):
        quote_all = rng.random() < 0.2
        return ",".join(
            f'"{field or ""}"' if quote_all or "," in (field or "") else field or ""
            for field in call[:8]
        )

    header = ",".join(CALL_TEXT.names)
    edge_case_lines = [
        "",
        "   ",
        "\t",
        header,
        "#short,U1,BS000001",
        ",,,,,,,",
        to_csv_line(_generate_call(rng, "long")) + ",extra,1",
    ]
    rows = []
    # early.csv was ingested before most stored records, so its rows replace the ones they duplicate.
    for file_name, ingested_at in (
        ("a.csv", datetime(2026, 4, 1)),
        ("b.csv", datetime(2026, 4, 2)),
        ("early.csv", FIRST_DAY),
    ):
        duplicates = rng.sample(existing_calls, 60)
        ids = [
            *(f"new-{rng.randrange(150)}" for _ in range(70)),
            *(call[0] for call in duplicates[:40]),
        ]
        lines = [
            header,
            *(
                to_csv_line(call)
                for call in [*(_generate_call(rng, i) for i in ids), *duplicates[40:]]
            ),
            *edge_case_lines,
        ]
        rows += [
            (file_name, line_number, line, ingested_at)
            for line_number, line in enumerate(lines, start=1)
        ]
    return rows


GOOD_LINE = "T1,Site,City,D1,2,2026-02-16,9,4,1,0.25,2,1.0,60.5"
GOOD_LINES = [
    GOOD_LINE,
    GOOD_LINE,
    '"T2","Silo ""B"", east",NULL,"NULL","", 2026-02-16 , +9,4,,2.5E-1,2,1.,.5',
    "#T3, back\\slash\\ ,null,Зель,-1,2024-02-29,0,9223372036854775807,0,0,0,-0.5,1e3",
    ",,,,,,,,,,,,",
]
BAD_LINES = [
    "",
    " ",
    GOOD_LINE + ",",
    GOOD_LINE.rpartition(",")[0],
    GOOD_LINE.replace(",2,2026", ",2147483648,2026"),
    GOOD_LINE.replace(",4,", ",4.0,"),
    GOOD_LINE.replace(",4,", ", ,"),
    GOOD_LINE.replace(",4,", ",\t4,"),
    GOOD_LINE.replace(",4,", ",null,"),
    GOOD_LINE.replace("02-16", "02-30"),
    GOOD_LINE.replace("02-16", "2-16"),
    *(
        GOOD_LINE.replace("60.5", number)
        for number in ("NaN", "Infinity", "1e999", "60d", "0x1p3")
    ),
]


def _generate_staged_lines() -> list[tuple]:
    uploads = [
        ("good.csv", GOOD_LINES),
        ("fixed.csv.gz", [GOOD_LINE, "oops", GOOD_LINE, "oops"]),
        ("header_only.csv", []),
        ("notes.txt", ["not a table"]),
        ("shouted.CSV", GOOD_LINES),
        ("good.csv.bak", GOOD_LINES),
        *((f"bad{i}.csv", [GOOD_LINE, line]) for i, line in enumerate(BAD_LINES)),
        ("fixed.csv.gz", GOOD_LINES[:3]),
        ("fixed.csv.gz", GOOD_LINES),
        ("good.csv", ["broken later"]),
        ("header_only.csv", GOOD_LINES),
        ("good_again.csv", GOOD_LINES),
    ]
    return [
        (upload_id, file_name, line_number, line)
        for upload_id, (file_name, lines) in enumerate(uploads, start=1)
        for line_number, line in enumerate([",".join(GOLD.names), *lines], start=1)
    ]
