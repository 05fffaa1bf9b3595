"""Small edge-case input tables with nulls, ties, duplicates, boundary values and hot keys holding a third of the rows.

All phone numbers, identity numbers, pages and corrupted bytes are synthetic test data.
"""

import json
import random
import struct
from datetime import datetime, timedelta

# Falls in a DST gap: clocks in the tests' time zone skip from 02:00 to 03:00 on this day.
BASE_TIME = datetime(2024, 3, 10, 2, 0)
CRAWL_TIMES = [BASE_TIME + timedelta(days=days) for days in (-20, 0, 7, 30, 60)]
PHONES = (
    ["5000000000"] * 12
    + [f"51000000{n:02}" for n in range(16)]
    + [
        None,
        None,
        "",
        "0051000000",
        "51000000",
        "+75100000001",
        "8(510)0000002",
        "5100000003 ",
        "скрыт",
    ]
)
IINS = (
    ["000000000000"] * 9 + [f"9000000000{n:02}" for n in range(14)] + [None, None, ""]
)
TITLES = ["Acme One 64GB"] * 8 + [
    "Acme One 128GB",
    "acme one 64gb",
    "Acme  One 64GB",
    "Acme Two",
    "Acme Tw",
    "Acmе Two",
    " Lead X",
    "Solo",
    " ",
    "",
    None,
    'Bolt 6.1", blue',
    "Bolt back\\slash",
    "Bolt two\nlines",
    "Ёж 😀",
    "Ёж ￮",
]
PRICES = ["120000", "120000", "120001", " 60000 ", "60000.50", "0.25", "999999", "7"]
PRICES += ["0", "-5", "1e3", "12 000", "", None, "9999999999"]
SIZES = [
    "4 Гб",
    "4 ГБ",
    "8 gb",
    "512 Мб",
    "1  Тб",
    "64Гб, Слот: есть",
    "2 модуля",
    "1.5 Гб",
    "",
    None,
]
INCOMES = [
    50000.0,
    50001.0,
    25000.0,
    90000.5,
    300000.0,
    2e6,
    1e12,
    0.0,
    -0.0,
    -5.0,
    None,
    float("nan"),
    float("inf"),
]
SMARTPHONES = [
    (0, "Acme", "One 64GB", 120000),
    (1, "Acme", "One 128GB", 180000),
    (2, "Acme", "Two", 60000),
    (5, "Acme", "Gone", 60000),
    (2**33, "Bolt", '6.1", blue', None),
    (2**33 + 1, None, None, 90000),
    (7, "", "Lead X", 30000),
    (8, "Solo", "", 0),
    (9, "Acme", "Refund", -50000),
    (10, None, None, None),
]
MODEL_IDS = [0] * 5 + [row[0] for row in SMARTPHONES] + [404, None]


def pack_record(entry_id: int, phone: bytes, *time: int) -> bytes:
    return struct.pack(">I10s", entry_id, phone) + struct.pack("<H5B", *time)


def make_listing_page(*links: str | None) -> str:
    anchors = ("" if link is None else f'<a href="{link}">x</a>' for link in links)
    return "".join(
        f'<div itemtype="http://schema.example/Product"><div class="title">{a}</div></div>'
        for a in anchors
    )


def make_product_page(
    title="Acme One 64GB", price="120000.90", seller=" Shop One ", specs=None
) -> str:
    specs = (
        specs or "Смартфон, Встроенная память: 128 Гб, Оперативная память: 4 Гб, 2 SIM"
    )
    return (
        f'<h1 itemprop="name">{title}</h1><meta itemprop="price" content="{price}">'
        f'<div class="card-body p-2"><a href="/s/1">{seller}</a></div><div class="excerpt">{specs}</div>'
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_time(with_micros: bool = False) -> datetime:
        offset = timedelta(
            days=choice([0, 0, 0, 1, 7, 30, 31, 55, 70]),
            minutes=choice([0, 0, 1, 2, 30, 60, 61]),
        )
        return (
            BASE_TIME
            + offset
            + timedelta(microseconds=choice([0, 0, 0, 1, 999999]) if with_micros else 0)
        )

    entries = [
        (
            choice([0, 1, 2, 65535, 65536, 2**31 - 1]),
            choice(PHONES[12:17] + ["", "51000000", "скрыт"] + ["1111111111"] * 4),
            random_time(),
        )
        for _ in range(30)
    ]
    application_forms = [
        (
            choice(PHONES),
            choice(IINS),
            choice(MODEL_IDS),
            choice(INCOMES),
            choice(["2024-03-10", None]),
        )
        for _ in range(160)
    ]
    application_forms += [("5000000000", "000000000000", 0, 2e6, None)] * 50
    return {
        "shop_pages": _make_page_rows(),
        "offers": [
            (
                choice(CRAWL_TIMES),
                choice(TITLES),
                choice(PRICES),
                choice(["A", "A", "B", "C", "я", "", None]),
                choice(SIZES),
                choice(SIZES),
            )
            for _ in range(300)
        ]
        + [(BASE_TIME + timedelta(days=14), "Solo", "по запросу", "A", None, None)],
        "smartphones": SMARTPHONES,
        "blacklist_dumps": _make_dump_rows(rng, entries),
        "blacklist_lines": _make_line_rows(),
        "blacklist_topic": _make_topic_rows(rng, entries),
        "blacklist": rng.choices(entries[:20], k=30)
        + [(None, None, None)] * 2
        + [(3, "5100000009", None), (None, "5100000001", None)],
        "api_requests": [
            (
                index - 5,
                choice(
                    ["https://a.example/r", "https://a.example/r?x=1"] * 6
                    + ["u" * 255, "u" * 256]
                ),
                random_time(True),
                body,
            )
            for index, body in enumerate(_make_request_bodies(rng))
        ],
        "applications": [
            (application_id, random_time(True), *choice(application_forms))
            for application_id in rng.sample(range(-20, 2000), 400)
        ],
        "decision_logs": [
            (
                log_id,
                choice(["https://a.example/r", "https://b.example/r"]),
                choice(PHONES),
                choice(["Отказ", "Отказ", "Одобрение", "отказ"]),
                random_time(),
            )
            for log_id in rng.sample(range(1, 900), 250)
        ],
    }


def _make_page_rows() -> list[tuple]:
    def make_product_url(name: str) -> str:
        return f"https://shop.example/p/{name}"

    def make_listing_url(page_no: int | str) -> str:
        return f"https://shop.example/phones/page{page_no}#products"

    product_pages = {
        "promo": make_product_page(),
        "marked": make_product_page(
            " <b>Bolt</b><!-- x --> 6.1&quot;, blue\r\n", " 7 ", "&nbsp;A &amp; B "
        ),
        "empty": make_product_page("", seller=""),
        "dear": make_product_page("Acme Two", "99999999999"),
        "wide": make_product_page(price="9" * 20),
        "spaced": make_product_page(price="120 000"),
        "greedy": make_product_page(
            specs="x, Встроенная память: 64Гб, Оперативная память: 4 Гб, Цвет: a: b, Вес: 190 г"
        ),
        "half": make_product_page(
            specs="x, Встроенная память: 64 Гб, Оперативная память: 1.5 Гб, y"
        ),
        "diskless": make_product_page(specs="x, Оперативная память: 2 Гб, y"),
        "untitled": make_product_page().replace("h1", "h2"),
        "unsold": '<div class="card-body"></div>' + make_product_page(),
        "brief": make_product_page().replace("excerpt", "excerpts"),
        "decoy": f"<script>{make_product_page('Fake')}</script><!-- {make_product_page('Old')} -->{make_product_page('Solo')[:-6]}",
        "blank": None,
    }
    links = [
        *map(make_product_url, product_pages),
        *[make_product_url("promo")] * 9,
        make_product_url("gone"),
        make_product_url("failed"),
        "/p/promo",
        None,
    ]
    responses = [
        (make_listing_url(1), 200, make_listing_page(*links[:9])),
        (make_listing_url(2), 200, make_listing_page(make_product_url("promo"))),
        (make_listing_url(2), 200, make_listing_page(*links[9:])),
        (make_listing_url(3), 200, make_listing_page(make_product_url("promo"))),
        (make_listing_url(3), None, None),
        (make_listing_url(5), 200, None),
        (make_listing_url("07"), 200, make_listing_page(make_product_url("promo"))),
        (make_product_url("failed"), 200, make_product_page()),
        (make_product_url("failed"), 404, make_product_page()),
        *[(make_product_url("promo"), 200, make_product_page(price="1"))] * 8,
        *((make_product_url(name), 200, html) for name, html in product_pages.items()),
    ]
    return [
        (index, *response, BASE_TIME) for index, response in enumerate(responses)
    ] + [(99, make_listing_url(1), 500, "", BASE_TIME - timedelta(days=1))]


def _make_dump_rows(rng: random.Random, entries: list[tuple]) -> list[tuple]:
    valid_records = [
        pack_record(entry_id, phone.encode().ljust(10), *time.timetuple()[:6])
        for entry_id, phone, time in entries
    ]
    edge_case_records = [
        pack_record(2**32 - 1, b'"a,\\" b \n\r', 2024, 2, 29, 23, 59, 59),
        pack_record(4, b' "x",\r\ny\\ ', 1, 1, 1, 0, 0, 0),
        pack_record(5, b"\xff100000000", 2024, 2, 30, 0, 0, 0),
        pack_record(6, b"5100000000", 2023, 2, 29, 0, 0, 0),
        pack_record(6, b"5100000000", 0, 1, 1, 0, 0, 0),
        pack_record(6, b"5100000000", 10000, 1, 1, 0, 0, 0),
        pack_record(6, b"5100000000", 2024, 1, 1, 24, 0, 0),
        pack_record(6, b"5100000000", 2024, 1, 1, 0, 0, 60),
        pack_record(7, b"51\0\0\0\0\0\0\0\0", 9999, 12, 31, 0, 0, 0),
    ]
    payloads = [
        b"",
        valid_records[0][:20],
        b"".join(edge_case_records) + b"xy",
        b"".join(rng.choices(valid_records + edge_case_records, k=2500)),
        *[b"".join(valid_records)] * 3,
    ]
    return [
        (dump_id, f"dump-{dump_id % 5}.bin", BASE_TIME, payload)
        for dump_id, payload in enumerate(payloads)
    ]


def _make_line_rows() -> list[tuple]:
    header = '"id","phone","datetime"'
    lines = [
        header,
        '258,"5100000001","2024-03-10 02:30:05"',
        '"007", 51 ,2024-3-1 2:3:4',
        '65535,"a"",""b\\","2024-01-01 00:00:00"',
        "0,,2024-01-01 00:00:00",
        '1,"","2024-01-01 00:00:00"',
        '65536,"1","2024-01-01 00:00:00"',
        '-1,"1","2024-01-01 00:00:00"',
        '1.5,"1","2024-01-01 00:00:00"',
        '1,"1","2023-02-29 00:00:00"',
        '1,"1","2024-01-01"',
        '1,"1"',
        "",
        header,
        '1,"1","2024-01-01 00:00:00",',
        '1,"1"x,"2024-01-01 00:00:00"',
        '1,"1,2024-01-01 00:00:00',
        "," * 30_000,
    ]
    return [
        (file_id, line_no, line)
        for file_id in (1, 2)
        for line_no, line in enumerate(lines[file_id - 1 :], 1)
    ]


def _make_topic_rows(rng: random.Random, entries: list[tuple]) -> list[tuple]:
    def serialize_entry(entry: tuple, **overrides) -> bytes:
        fields = {
            "id": entry[0],
            "phone": entry[1],
            "datetime": str(entry[2]),
            **overrides,
        }
        return json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.3
        ).encode()

    edge_cases = [
        {"id": "1"},
        {"id": 1.5},
        {"id": 2**31},
        {"id": 2**63},
        {"phone": 51},
        {"phone": "x" * 11},
        {"datetime": "2024-3-1 2:3:4"},
        {"datetime": None},
        {"note": {"id": 9}},
    ]
    values = [
        serialize_entry(entry)
        for entry in rng.choices(entries[10:] + entries[10:11] * 8, k=90)
    ]
    values += [serialize_entry(entries[0], **edge_case) for edge_case in edge_cases]
    values += [
        None,
        None,
        b"",
        b"\xff",
        serialize_entry(entries[0])[:-1],
        serialize_entry(entries[0]) + b"x",
        b"[" + serialize_entry(entries[0]) + b"]",
    ]
    keys = [None, b"", b"\x00\x01", b"\x00\x00\xff\xff", b"\x00" * 5]
    return [
        (
            rng.choice([0, 0, 0, 1, 4]),
            offset,
            BASE_TIME + timedelta(minutes=offset + rng.choice([0, 0, -30])),
            rng.choice(keys),
            message,
        )
        for offset, message in zip(rng.sample(range(120), len(values)), values)
    ]


def _make_request_bodies(rng: random.Random) -> list[str | None]:
    def make_body(**overrides) -> str:
        fields = {
            "ctn": rng.choice([*PHONES, 5100000001, 1.5, True]),
            "iin": rng.choice(IINS),
            "smartphoneID": rng.choice([*MODEL_IDS, "2", "новый", 1.5]),
            "income": rng.choice([50000, 50001, "90000.5", 3e5, 0, None, "нет", [1]]),
            "creationDate": rng.choice(["2024-03-10", 20240310, None]),
        }
        return json.dumps(
            {**fields, **overrides},
            indent=rng.choice([None, 1]),
            sort_keys=rng.random() < 0.5,
        )

    malformed_bodies = [
        None,
        "",
        "{}",
        "null",
        f"[{make_body()}]",
        make_body()[:-1],
        make_body() + "{}",
        make_body().replace('"', "'"),
    ]
    malformed_bodies += [
        make_body(extra={"ctn": 1}),
        make_body().replace("smartphoneID", "smartphoneId"),
    ]
    return [make_body() for _ in range(150)] + malformed_bodies
