"""Small edge-case tables with frequent nulls, duplicates, ties, hot keys and boundary dates.

All email addresses, codes and messages are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta

EMAILS = [
    None,
    "",
    "a@x.test",
    "A@x.test",
    "a@x.test ",
    "é@x.test",
    "￮@x.test",
    "😀@x.test",
]
EMAILS += [f"user{i}@x.test" for i in range(40)]
CODES = [
    *(None, "", " ", "NULL", "SAVE", "save", "\tSAVE\r\n", "É", "é", "é", "￮", "😀"),
    *("No Coupon Code", "no coupon code", "NO COUPON CODE", "No Coupon Code\n"),
    *(
        'a,"b"',
        'say: "hi',
        "back\\slash\\",
        "two\nlines",
        "X_coupon_active_subscriptions_Y",
    ),
]
STATUSES = [None, "", "conversion", "Paused", "other", "unknown", "None", "New Signup"]
STATUSES += ["Conversion"] * 5 + ["Canceled"] * 3 + ["Past Due"] * 2
TARGET_IDS = [None, "", "one", "ONE", "one ", "two", "three", "unlisted"]
VISITORS = [None, -1, 0, 2**62, *range(1, 40)]
SEGMENT_IDS = [None, "", "big", "small", "twin", "unconfigured"]
COUNTS = [None, -5, 0, 1, 1, 2, 3, 10, 2**40]
BOUNDARY_DAYS = [
    *(
        "1969-12-31",
        "1970-01-01",
        "1970-01-02",
        "2023-05-31",
        "2023-06-30",
        "2023-07-01",
    ),
    *(
        "2023-07-31",
        "2023-08-01",
        "2024-01-29",
        "2024-01-30",
        "2024-01-31",
        "2024-02-11",
    ),
    *(
        "2024-02-12",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2024-03-23",
        "2024-03-24",
    ),
    *("2024-03-30", "2024-03-31", "2024-04-01", "2099-12-31"),
]
START_DATES = [
    *(
        None,
        "",
        "2024-02-12",
        "2024-2-5",
        "2023-7-01",
        "2024-02-30",
        "1900-02-29",
        "0001-01-01",
    ),
    *(
        "0000-01-01",
        "1969-12-31",
        "9999-12-31",
        " 2024-02-12",
        "2024-02-12\n",
        "２０２４-02-12",
    ),
]
LAST_MS = [
    None,
    "",
    "0",
    "-1",
    "1711843200",
    "1711843199999",
    "1711843200000",
    "17118432000000",
]
BODIES = [
    *(
        None,
        "",
        "{}",
        "[]",
        "null",
        "<html>",
        '"{}"',
        '{"results":',
        '{"results":[]} trailing',
    ),
    *(
        '{"results":null}',
        '{"results":[]}',
        '{"results":[null]}',
        '{"results":[{},{"views":1}]}',
    ),
    *('{"results":{}}', '{"results":"[]"}', '{"results":[3]}', '{"results":["{}"]}'),
    *(
        json.dumps(
            {"took": 3, "results": [{"views": value, "clicks": value, "Views": 99}]}
        )
        for value in (None, 0, 7, -2, 2**50, 2**63, 1.5, "7", True, [7])
    ),
]

SEGMENTS = [
    ("Big", "big", 1),
    ("Équipe/1=2", "small", 0),
    ("Twin A", "twin", 2),
    ("007", "twin", 2),
    ("", "", 3),
    ("Nobody", "empty", 4),
]
TARGETS = [
    ("Web", "page", ["one"], 0),
    ("Both", "page", ["one", "two", "two", None], 1),
    ("Blank", "page", [""], 2),
    ("Silent", "page", ["never fires"], 3),
    ("Web", "feature", ["two"], 0),
    ("Twice", "feature", ["three", "two", "three"], 1),
    ("Planned", "feature", [], 2),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows per table. About a third share one email or visitor; a tenth are duplicated."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(values: list) -> object:
        return values[-1] if rng.random() < 1 / 3 else choice(values)

    def random_date() -> date:
        if rng.random() < 0.4:
            return date.fromisoformat(choice(BOUNDARY_DAYS))
        return date(2024, 4, 5) - timedelta(days=rng.randrange(choice([60, 290])))

    def random_timestamp() -> datetime:
        return datetime.combine(random_date(), choice([time.min, time(12), time.max]))

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def generate_rows(size: int, make_row: Callable[[int], tuple]) -> list[tuple]:
        rows = [make_row(i) for i in range(size)]
        rows += rng.choices(rows, k=size // 10)
        return rng.sample(rows, len(rows))

    def make_snapshot(_: int) -> tuple:
        snapshot_date = choice(
            [None, "2024-03-27", "2024-03-29", "2024-03-29", "2024-03-31"]
        )
        return (snapshot_date, *(choice([None, 1, 2]) for _ in range(13)))

    def make_status(_: int) -> tuple:
        return (
            skewed_choice(EMAILS),
            choice(STATUSES),
            maybe_null(random_date()),
            random_timestamp(),
        )

    def make_signup(_: int) -> tuple:
        return (
            choice(CODES),
            maybe_null(random_timestamp()),
            skewed_choice(EMAILS),
            skewed_choice(VISITORS),
            random_timestamp(),
        )

    def make_coupon_use(_: int) -> tuple:
        return (
            choice(CODES),
            skewed_choice(EMAILS),
            maybe_null(random_timestamp()),
            random_timestamp(),
        )

    def make_coupon_rate(_: int) -> tuple:
        percent = choice([None, "0", "33.32", "33.33", "33.34", "49.99", "50", "100"])
        return choice(CODES), choice(COUNTS), choice([None, 0, 1]), percent

    def make_event(_: int) -> tuple:
        return (
            skewed_choice(VISITORS),
            choice(TARGET_IDS),
            maybe_null(random_date()),
            choice(COUNTS),
            random_timestamp(),
        )

    def make_payload(payload_id: int) -> tuple:
        keys = ["report_date", "total", "total", "", "note"]
        for code in rng.sample(CODES[1:], 8):
            keys += [f"{code}_coupon_active_subscriptions", f"{code}_total_trials"] * 2
            keys += [f"{code}_total_conversions", f"{code}_conversion_rate"]
        values = [
            *COUNTS,
            *COUNTS,
            12.5,
            "7",
            "03/30/2024",
            " padded",
            True,
            2**63,
            {"total": 9},
        ]
        members = (
            f"{json.dumps(key, ensure_ascii=choice([True, False]))} : {json.dumps(choice(values))}"
            for key in rng.sample(keys, choice([0, 20, 40, 40]))
        )
        text = "{" + choice([",", ",\n  "]).join(members) + "}"
        malformed = [
            None,
            "",
            text[:-1],
            f"[{text}]",
            f"{text} {text}",
            '"ping"',
            "null",
            "7",
        ]
        text = choice([text, text, text, f"\n {json.dumps(text)}", choice(malformed)])
        report_day = choice(
            [None, "2024-03-01", "2024-03-02", "2024-03-05", "2024-03-06"]
        )
        return (
            payload_id,
            choice([None, 1, 1, 2, 3]),
            report_day,
            choice(["2024-03-07", "2024-03-08"]),
            text,
        )

    def make_response(request_id: int) -> tuple:
        return (
            request_id,
            choice([None, 1, 1, 2, 3]),
            choice([None, "Page", *["page", "feature"] * 4]),
            choice(SEGMENT_IDS),
            choice(TARGET_IDS),
            choice([choice(START_DATES), str(random_date())]),
            choice([choice(LAST_MS), "1711843200000"]),
            choice([None, 399, 400, 503, *[200] * 8]),
            choice(BODIES),
        )

    return {
        "stats_daily": generate_rows(30, make_snapshot),
        "signup_churn": generate_rows(600, make_status),
        "trial_signups": generate_rows(120, make_signup),
        "coupon_activity": [
            *generate_rows(250, make_coupon_use),
            ("only anonymous", None),
        ],
        "coupon_rates": generate_rows(30, make_coupon_rate),
        "page_events": generate_rows(900, make_event),
        "feature_events": generate_rows(900, make_event),
        "segment_members": generate_rows(
            120, lambda _: (choice(SEGMENT_IDS), skewed_choice(VISITORS))
        ),
        "dim_segment": SEGMENTS,
        "dim_target": TARGETS,
        "payloads": generate_rows(60, make_payload),
        "responses": generate_rows(700, make_response),
    }
