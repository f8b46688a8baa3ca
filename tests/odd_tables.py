"""Small input tables covering edge cases. All rows, including the malformed CSV lines, are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import HEADER, at, feed_lines, make_listing, update

NAN = float("nan")
LEAST, MOST = -(2**63), 2**63 - 1

_CHOICES = {
    "category": ["crm"] * 6
    + ["CRM", "chat", "chat", "wallets", "", "émoji 🚀", "ｗide", None],
    "vertical": ["Business", "Business", "AI", "AI", "Crypto", "ai", "", None],
    "free": [True, True, False, None],
    "starting": [
        0.0,
        0.0,
        -0.0,
        -5.0,
        4.9999,
        5.0,
        9.99,
        20.0,
        20.0001,
        100.0,
        100.01,
        200.0,
        200.5,
        NAN,
        None,
    ],
    "highest": [
        -20.0,
        -1.0,
        0.0,
        12.5,
        49.99,
        49.9912,
        49.9937,
        50.0,
        99.0,
        10_000.0,
        99_999.0,
        NAN,
        None,
        None,
    ],
    "plans": [-1, 0, 1, 2, 3, 3, 4, None],
    "rating": [-1.0, 0.0, 3.9, 4.1, 4.25, 4.4, 4.4, 4.5, 4.7, 5.0, 8.6, NAN, None],
    "features": [-1, 0, 3, 8, 12, 12, 15, 31, 340, None],
    "website": [
        "https://one.example",
        " HTTP://WWW.One.example/ ",
        "one.example:8080/x",
        "https://store.example/a?ref=1",
        "https://store.example/b#top",
        "www.www.two.test",
        "coming soon",
        "",
        None,
    ],
}
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    'Say "hi", twice',
    "back\\slash",
    "two\nlines",
    "Café",
    "Cafe\u0301",
    "x" * 600,
]


def _random_attributes(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _CHOICES.items()}


def listings() -> list[dict]:
    """Build shuffled listings with non-contiguous IDs, skewed so that a third of the rows share one name."""
    rng = random.Random(1)
    names = (
        ["Flood"] * 70
        + _EDGE_CASE_NAMES * 2
        + [f"Tool {number}" for number in range(110)]
    )
    rng.shuffle(names)
    rows = [
        make_listing(3 * index - 30, name, **_random_attributes(rng))
        for index, name in enumerate(names)
    ]
    rows += [
        make_listing(
            1000 + n, f"Unpriced {n}", category="unpriced", highest=None, rating=None
        )
        for n in range(5)
    ]
    rows += [
        make_listing(
            2000 + n, f"Split {n}", category="split", vertical=("Crypto", "AI")[n % 2]
        )
        for n in range(4)
    ]
    rng.shuffle(rows)
    return rows


def updates() -> list[dict]:
    """Build updates with ties, nulls, late and early arrivals, duplicates, and no observations in February."""
    rng = random.Random(2)
    delays = [
        timedelta(minutes=minutes)
        for minutes in (0, 5, 5, -7, 48 * 60, 48 * 60 + 1, 20 * 1440, -9 * 1440)
    ]
    names = ["Flood"] * 8 + [
        "Tool 1",
        "Tool 2",
        "Newcomer",
        "Other newcomer",
        "Split 0",
        *_EDGE_CASE_NAMES[:4],
    ]
    rows = []
    for update_id in rng.sample(range(1000), 160):
        observed = at(rng.choice(["01-20", "03-05", "03-27"])) + timedelta(
            hours=6 * rng.randrange(40)
        )
        row = update(
            update_id, rng.choice(names), None, "01-01", **_random_attributes(rng)
        )
        row["received_at"] = observed + rng.choice(delays)
        row["observed_at"] = observed if rng.random() > 0.05 else None
        rows.append(row)
    return rows + rows[:12]


def delivered_files() -> dict[str, list[str]]:
    def csv_row(
        name: str, free: str = "true", price: str = "5", count: str = "3"
    ) -> str:
        return (
            f"{name},crm,Business,{free},{price},50,{count},4.5,20,https://one.example"
        )

    return {
        "z_first.csv": [
            "",
            HEADER,
            csv_row("A"),
            "",
            csv_row('"B, ""the"" tool"'),
            csv_row("A", price="7"),
            "Short,chat",
        ],
        "a_reordered.csv": [
            ",".join(reversed(HEADER.split(","))),
            "N/A,3.7,9.5,1e1,.5,+2.,FaLsE,AI,chat,A",
        ],
        "marked.csv": [
            "\ufeff" + HEADER + ',notes,"a ""b""",notes,rating',
            csv_row('5" disk') + ",x,y,z,oops",
        ],
        "tokens.csv": [
            HEADER,
            '"NA",#N/A N/A,"",null,nan,"<NA>",None,-1.#IND,NULL,n/a',
            ",,,,,,,,,",
            " ",
        ],
        "header only.csv": [HEADER],
        "sent.csv": [HEADER, csv_row("J"), csv_row("K")],
        "sent again.csv": [HEADER, csv_row("K"), "", csv_row("J")],
        "sent with more.csv": [
            HEADER,
            csv_row("J"),
            csv_row("K"),
            csv_row("K"),
            csv_row("K"),
        ],
        "_blank": ["", ""],
        "recased.csv": [HEADER.replace("rating", "Rating"), csv_row("C")],
        "broken/header.csv": ['"' + HEADER, csv_row("D")],
        "quotes.csv": [
            HEADER,
            csv_row("E"),
            csv_row('"open'),
            csv_row('"closed"after'),
            '"ends with ""',
        ],
        "surplus.csv": [HEADER, csv_row("F") + ","],
        "flags.csv": [
            HEADER,
            csv_row("G", free="yes", price="$12"),
            csv_row("G", free=" true"),
            HEADER,
        ],
        "numbers.csv": [
            HEADER,
            *(
                csv_row("H", price=price)
                for price in ("$12", " 5", "5d", "inf", "1e999", "0x10", ".", "1e", "٣")
            ),
            csv_row("H", count="1e19"),
            csv_row("H", count="-0.9"),
        ],
    }


def rules() -> list[dict]:
    fields = (
        "suite",
        "expectation",
        "column_name",
        "min_value",
        "max_value",
        "value_set",
        "mostly",
    )
    rows = [
        ("fine", "exists", "rating", None, None, None, None),
        ("fine", "unique", "listing_id", None, None, None, None),
        ("fine", "between", "rating", None, None, None, None),
        ("fine", "between", "plan_count", 0.5, NAN, None, 0.5),
        ("fine", "in_set", "vertical", None, None, [], 0.0),
        ("strict", "unique", "starting_price_usd", None, None, None, 0.9),
        ("strict", "unique", "free_plan", None, None, None, None),
        ("strict", "between", "rating", 5.0, 0.0, None, NAN),
        ("strict", "in_set", "free_plan", None, None, ["true", None, "true"], 0.4),
        ("strict", "in_set", "category", None, None, None, None),
        ("unfit", "exists", "Rating", None, None, None, None),
        ("unfit", "between", "website", 0.0, 1.0, None, None),
        ("unfit", "in_set", "rating", None, None, ["4.5"], None),
        ("unfit", "unique", "seats", None, None, None, None),
        ("unfit", "matches", "website", None, None, None, None),
    ]
    return [
        {"rule_id": index, **dict(zip(fields, row))} for index, row in enumerate(rows)
    ]


def bands() -> list[dict]:
    upper_bounds = {
        "capped": [20.0, -1.0, 5.0],
        "tied": [None, 9.99, 9.99, None],
        "wide": [1e300, -1e300, 0.0],
    }
    rows = [
        (scheme, upper) for scheme, bounds in upper_bounds.items() for upper in bounds
    ]
    return [
        {
            "band_id": 50 - index,
            "scheme": scheme,
            "band_name": f"to {upper}",
            "upper_usd": upper,
        }
        for index, (scheme, upper) in enumerate(rows)
    ]


def orders() -> list[dict]:
    rng = random.Random(3)
    totals = [1000 + rng.random() for _ in range(92)] + [
        None,
        NAN,
        float("inf"),
        float("-inf"),
    ] * 2
    rows = [(total, rng.choice(["high", "HIGH", "low", None])) for total in totals] + [
        (None, "never priced")
    ]
    return [
        {"o_orderkey": key, "o_totalprice": total, "o_orderpriority": priority}
        for key, (total, priority) in enumerate(rows)
    ]


def everything() -> dict[str, list[dict]]:
    return {
        "listings": listings(),
        "listing_updates": updates(),
        "feed_lines": feed_lines(delivered_files()),
        "quality_rules": rules(),
        "price_bands": bands(),
        "orders": orders(),
    }


def nothing_known() -> dict[str, list[dict]]:
    """Build tables whose measures are all null, so no median is available for imputation."""
    nulls = dict.fromkeys(
        ("free", "starting", "highest", "plans", "rating", "features")
    )
    return {
        "listings": [
            make_listing(1, None, vertical="AI", category="chat", **nulls),
            make_listing(2, "A", **nulls),
        ],
        "listing_updates": [
            update(1, "A", "01-05", vertical=None, category=None, **nulls)
        ],
        "feed_lines": feed_lines({"blank.csv": [HEADER, ","]}),
        "quality_rules": rules(),
        "price_bands": bands(),
        "orders": [{"o_orderkey": 1}],
    }


def extremes() -> dict[str, list[dict]]:
    """Build tables with IDs and counts at the int64 limits, huge and tiny prices, and boundary timestamps."""
    baseline = [
        make_listing(
            n,
            f"Tool {n}",
            free=n % 2 == 0,
            starting=n * 9.0,
            rating=n % 5.0,
            features=n,
        )
        for n in range(20)
    ]
    timestamps = [
        datetime(1, 1, 2, tzinfo=UTC),
        datetime(1899, 12, 30, tzinfo=UTC),
        datetime(9999, 12, 31, tzinfo=UTC),
    ]
    return {
        "listings": [
            *baseline,
            make_listing(
                MOST, "Vast", features=MOST, plans=MOST, starting=1e100, highest=1e100
            ),
            make_listing(MOST - 1, "Vaster", features=MOST, plans=MOST),
            make_listing(
                LEAST,
                "Void",
                features=LEAST,
                plans=LEAST,
                category="void",
                vertical="Crypto",
            ),
            make_listing(-5, "Tiny", starting=5e-324, highest=-1.0, rating=-0.0),
        ],
        "listing_updates": [
            update(LEAST, "Tool 1", "01-01", features=MOST, plans=MOST),
            update(MOST, "Tool 2", "02-01", features=MOST, plans=MOST),
            update(9, "Void", "02-02"),
            *(
                update(n, "Tool 3", None, "03-01") | {"observed_at": ts}
                for n, ts in enumerate(timestamps)
            ),
        ],
        "quality_rules": rules(),
        "price_bands": bands(),
    }
