"""A small shop dataset with many edge cases. All data, including corrupted text, is synthetic.

Timestamps cluster around hour and day boundaries and the jobs' exact thresholds. The data has
frequent ID collisions, two hot keys (a session and an ad user), and every kind of data quality issue.
"""

from __future__ import annotations

from functools import cache
from random import Random

from tests.rows import MIDNIGHT_MS, make_action, at, line

DAY = 86_400
USER_IDS = [*range(1, 25), 3_000_000_001, -7]
GAP_SECONDS = [0, 0, 1, 1, 2, 5, 30, 299, 300, 301, 1799, 1800, 1801, 3600, DAY]
START_OFFSETS = [
    -30 * DAY,
    -16 * DAY,
    -8 * DAY,
    -DAY - 3,
    -1801,
    -3,
    0,
    3597,
    DAY - 2,
    9 * DAY,
]
ID_LISTS = [
    "1",
    "2",
    "1,2",
    "2,1",
    "1,2,3",
    "1,1,2",
    "3,4,5",
    "2,2,",
    "",
    ",",
    " 1",
    "07,7",
    "x,𠀋,～",
]
KEYWORDS = [
    "tea",
    " Tea ",
    "green  tea",
    "GREEN TEA",
    "tea\t",
    "ÉCLAIR",
    "éclair",
    "",
    "  ",
    "茶",
]
DIRTY_VALUES = {
    "action_time": [
        None,
        "",
        "2018-11-31 10:00:00",
        "2018-12-24 24:00:00",
        "2018-12-24 10:00:60",
        "2018-12-24T10:00:00",
        "2018-12-24 10:00",
        "2018-12-24 10:00:00\n",
        "2018-12-4 10:00:00",
    ],
    "date": [
        None,
        "",
        "20181201",
        "2018-12-28 ",
        "2018-02-30",
        "2018-11-01",
        "2018-12-28",
    ],
    "session_id": [None, None, "", "S1", "s2"],
    "user_id": [99, 2],
    "page_id": [0, 9000],
    "click_category_id": [None, 0, 2],
    "click_product_id": [None, 0, 3],
    "order_category_ids": ["1", ""],
    "pay_category_ids": ["-1,2"],
    "search_keyword": KEYWORDS,
}
MALFORMED_LINES = [
    None,
    "",
    f"{MIDNIGHT_MS} N a 1",
    f"{MIDNIGHT_MS}\tN\ta\t1\t1",
    f" {line()}",
    f"{line()}\r",
    f"{line()}\n",
    f"{line()}.0",
    f"{MIDNIGHT_MS} N a ١ 1",
    f"{MIDNIGHT_MS} N a 9223372036854775808 1",
    f"{MIDNIGHT_MS} N New Town 1 1",
    f"{MIDNIGHT_MS}000 N a 1 1",
    "-1 N a 1 1",
    "4102444800000 N a 1 1",
]
EDGE_CASE_LINES = [
    f"{line()} extra fields",
    f"+{MIDNIGHT_MS} N a 0000000000000000000000002 +1",
    f"{MIDNIGHT_MS}   -9223372036854775808 9223372036854775807",
    line(area="N:a", city="b"),
    line(area="N", city="a:b"),
    "0 N a 1 1",
    "4102444799999 N a 1 1",
]
CONDITIONS = [
    '{startDate:"2018-12-01", endDate:"2018-12-24", startAge:"20", targetPageFlow:"1,2,3"}',
    '{"endAge":"030", "endDate":null, "targetPageFlow":"0,1,2,1,2,2"}',
    '{startAge:"", gender:"f,F", professionals:"nurse", city:"1,02,3",'
    ' targetPageFlow:"01,2, 3,4,5"}',
    '{keywords:"tea, Tea ,", endAge:"99999999999999999999", note:"no flow"}',
    '{categoryIds:"1,-1", startAge:25, targetPageFlow:"4"}',
    '{startDate:"2019-01-01", endDate:"2018-01-01", targetPageFlow:"1,2"}',
    "{}",
    '{startAge:"adult"}',
    '{endAge:"-5"}',
    '{startDate:"2018-11-05", endDate:"2018-',
    '[{startAge:"20"}]',
    "",
    None,
]


def _random_action_fields(rng: Random) -> dict:
    category_ids = rng.choice(ID_LISTS)
    product_ids = rng.choice(ID_LISTS[:6] + ID_LISTS)
    click_fields = {
        "click_category_id": rng.randint(1, 4),
        "click_product_id": rng.randint(1, 12),
    }
    return rng.choice(
        [
            {},
            {"search_keyword": rng.choice(KEYWORDS)},
            {"order_category_ids": category_ids, "order_product_ids": product_ids},
            {"pay_category_ids": category_ids, "pay_product_ids": product_ids},
            *[click_fields] * 3,
        ]
    )


def _generate_actions(rng: Random) -> list[dict]:
    rows = []
    for session_index, num_actions in enumerate(
        [500, *(rng.randint(1, 16) for _ in range(110))]
    ):
        user_id = rng.choice(USER_IDS) if session_index else 1
        page_id = 0
        offset_seconds = rng.choice(START_OFFSETS) if session_index else -9 * DAY
        for _ in range(num_actions):
            page_id = page_id % 7 + 1 if rng.random() < 0.7 else rng.randint(1, 9)
            row = make_action(
                offset_seconds,
                user_id=user_id,
                session_id=f"s{session_index}",
                page_id=page_id,
            )
            row |= _random_action_fields(rng) | {"city_id": rng.randint(1, 8)}
            if rng.random() < 0.15:
                column = rng.choice(list(DIRTY_VALUES))
                row[column] = rng.choice(DIRTY_VALUES[column])
            rows += [row] * rng.choice([1] * 12 + [2, 4])
            offset_seconds += rng.choice(GAP_SECONDS)
    for start_id in (1, 20, 30, 35):
        rows.append(
            make_action(
                order_product_ids=",".join(map(str, range(start_id, start_id + 45)))
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_ad_log(rng: Random) -> list[dict]:
    lines = [
        (rng.randrange(DAY * 1000), value)
        for value in MALFORMED_LINES + EDGE_CASE_LINES
    ]

    def add_click(event_ms: int, uid: int, ad_id: int, delays_ms: list[int]) -> None:
        value = line(
            event_ms,
            uid,
            ad_id,
            rng.choice(["N", "N", "n", "南", ""]),
            rng.choice("abc"),
        )
        for _ in range(rng.choice([1] * 9 + [2])):
            lines.append((event_ms + rng.choice(delays_ms), value))

    for _ in range(70):
        uid, event_ms = rng.choice(USER_IDS), rng.choice(START_OFFSETS[3:9]) * 1000
        for _ in range(rng.randint(1, 12)):
            delays_ms = [0, 0, 300, -5, 60_000, 60_001, 3_600_000, 2 * DAY * 1000]
            add_click(event_ms, uid, rng.choice([1, 2, 3, 10, 12]), delays_ms)
            event_ms += rng.choice(GAP_SECONDS) * 1000 + rng.choice([0, 0, 0, 1, -1])
    bursts = [
        (1, 0, 150),
        (1, 50_000, 60),
        (1, DAY, 330),
        (1, 2 * DAY + 900, 120),
        (2, -40, 170),
    ]
    for uid, start_seconds, num_clicks in [*bursts, (3, 5000, 130), (5, 9000, 110)]:
        for index in range(num_clicks):
            add_click(start_seconds * 1000 + index // 3 * 1500, uid, 1, [0, 0, 1500])
    for minute in range(6):
        for fraud_ring in ([6, 7, 8], [8, 9], [11, 12]):
            for uid in fraud_ring:
                add_click(
                    (7000 + 60 * minute + fraud_ring[0]) * 1000 + uid, uid, 2, [100]
                )
    last_arrival_ms = max(arrival_ms for arrival_ms, _ in lines)
    for age_ms in range(0, 3_700_000, 50_000):
        add_click(
            last_arrival_ms - age_ms, rng.choice(USER_IDS), rng.randint(1, 3), [0]
        )

    records, offsets = [], [0, 100, 2**20 - 300]
    for arrival_ms, value in sorted(lines, key=lambda entry: entry[0]):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1, 1, 1, 4])
        log_position = {"log_partition": partition, "log_offset": offsets[partition]}
        records.append(
            {"arrived_at": at(arrival_ms / 1000), **log_position, "value": value}
        )
    return sorted(records, key=lambda record: tuple(record.values())[:3])


@cache
def messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for each table, keyed by table name. The ad log is in arrival order."""
    rng = Random(seed)
    users = [
        {
            "user_id": user_id,
            "username": f"user{user_id}",
            "age": rng.choice([None, -1, 19, 20, 25, 30, 35, 50, 51, 119, 999]),
            "professional": rng.choice([None, "nurse", "Nurse", "baker"]),
            "gender": rng.choice([None, "f", "m", ""]),
        }
        for user_id in [*USER_IDS[:-3], *USER_IDS[-2:], 2, 3, 3]
    ]
    cities = [
        (1, "a", "N"),
        (2, "b", "N"),
        (2, "b", "N"),
        (3, "a", "N"),
        (4, None, "N"),
    ]
    cities += [
        (5, "𠀋", "南"),
        (5, "～", "南"),
        (6, "c", None),
        (7, "a", "W"),
        (9, "idle", "W"),
    ]
    products = [
        *((i, f"product {i}") for i in range(2, 12)),
        (3, "renamed"),
        (4, None),
        (12, None),
    ]
    return {
        "user_visit_action": _generate_actions(rng),
        "ads_log": _generate_ad_log(rng),
        "user_info": users + [{"user_id": 1, "age": 30}] * 2,
        "product_info": [
            {"product_id": i, "product_name": name} for i, name in products
        ],
        "city_info": [
            dict(zip(("city_id", "city_name", "area"), city)) for city in cities
        ],
        "task_conditions": [
            {"condition_id": i, "params": p} for i, p in enumerate(CONDITIONS)
        ],
        "prior_bans": [{"uid": uid} for uid in ("4", "5", "03", "6 ", "nobody", "777")],
        "fraud_reviews": [
            {"user_id": uid, "is_fraud": rng.choice([True, False, None])}
            for uid in [*USER_IDS, 555]
        ],
    }
