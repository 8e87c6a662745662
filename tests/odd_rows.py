"""Small test tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import json
import math
import random
from datetime import datetime

EDGE_CASE_STRINGS = [
    "aa",
    "AA ",
    " AA",
    "ＡＡ",
    "",
    " ",
    "Zoë",
    "Zoë",
    "🌟",
    "￮",
    "#x",
    "NaN",
    "null",
    "it's",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "tab\there",
    "two\nlines",
    "cr\r\nlf\r",
    "(x)",
    "a}b",
    "${x}",
    "x_encoded_y",
    "nul\0byte",
    "long " * 400,
]

MALFORMED_JSON = [
    "",
    " ",
    "\t ",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"dofW": 1}]',
    "{}",
    " {} ",
    "not json",
    '{"dofW": 1',
    '{"dofW": 1} trailing',
    '{"dofW": 1}{"dofW": 2}',
    '{"dofW": 1}, {"dofW": 2}',
    '{"dofW": 1}}',
    '{"dofW": 1}]}',
    "{'dofW': 1}",
    "{dofW: 1}",
    '{"dofW": 01}',
    '{"carrier": "a\\qb"}',
    '{"dist": tru, "dofW": 1}',
    '{"dofW": "1", "carrier": "x", "dist": 1',
    '{"extra": {"a": 1}, "dofW": ',
    '{"dofW": 5.0}',
    '{"dofW": 1e2}',
    '{"dofW": "5", "dist": "1.5", "carrier": "kept"}',
    '{"dofW": 2147483648}',
    '{"dofW": -2147483648}',
    '{"dofW": 123456789012345678901234}',
    '{"dofW": true, "dist": false}',
    '{"dofW": "", "dist": ""}',
    '{"dofW": {"carrier": "inner"}, "dist": [1, 2], "origin": "kept"}',
    '{"dist": "NaN"}',
    '{"dist": "\\u004eaN"}',
    '{"dist": "Infinity", "arrdelay": NaN}',
    '{"dist": NaN}',
    '{"dofW": null, "dist": null, "carrier": null, "extra": {}}',
    '{"dofw": 3, "DEST": "x", "Carrier": "y"}',
    '{"carrier": 12, "origin": true, "dest": [1, "a"], "_id": {"a": 1}}',
    '{"corrupt": "x", "dofW": 2}',
    '{"extra": {"dofW": "bad", "dist": 1}, "dist": 0.1, "depdelay": 1E2, "arrdelay": -7}',
]

# Lines that JSON parsers disagree on, mapped to the expected (status, invalid fields, carrier, distance).
AMBIGUOUS_JSON = {
    '{"dist": {"k": 1, "k": 2}, "carrier": "AA"}': ("bad_field", "dist", "AA", None),
    '{"dofW": [{"a": {"k": 1, "k": 2}, "dist": 9}], "dist": 5}': (
        "bad_field",
        "dofW",
        None,
        5.0,
    ),
    '{"carrier": "AA"},{"_id":"end of line"}]}': ("unreadable", None, None, None),
    '{"dist": Infinity, "carrier": "Infinity"}': (
        "bad_field",
        "dist",
        "Infinity",
        None,
    ),
    '{"arrdelay": -INF, "depdelay": +Infinity, "dist": NaN}': (
        "bad_field",
        "arrdelay,depdelay",
        None,
        math.nan,
    ),
    '{"dist": "\\u0049nfinity", "dofW": NaN}': ("bad_field", "dist,dofW", None, None),
    '{"dist": 1e999, "carrier": "NaN"}': ("ok", None, "NaN", math.inf),
}

MALFORMED_PHOTO_LINES = [
    "",
    "  ",
    "\t",
    ",",
    ",,,",
    "UserId,PhotoId,Filter,Likes",
    "UserId,PhotoId",
    "x,PhotoId,y,5",
    "1,p1",
    "1,p1,f,",
    "1,,f,3",
    '1,"p1",f,3',
    '1,p1,"a, b",3',
    '1,p1,"say ""hi""",3',
    '1,p1,"open, 3',
    '1,p1,"",3',
    '1,p1,"""",3',
    '1,p1,a"b,3',
    '1,p1,"a"b,3',
    '1,p1, "a,b",3',
    '"1",p1,f,"1,204"',
    '1,p1,f,"',
    '1,p1,f,""',
    "1,p1,f,3,",
    "1,p1,f,3,4,5",
    "+1,p1,f,-007",
    "1 ,p1,f, 3",
    "1,p1,f,1\t2",
    "1,p1,f,1.2k",
    "٣,p1,f,３",
    "1,p1,f,3 ",
    "1,#p,f,back\\",
    "1, ,f, ",
    "9223372036854775807,p1,f,-9223372036854775808",
    "9223372036854775808,p1,f,0000000000000000000000012",
    '1,p1,"' + 'long "" field, ' * 3000 + '",3',
]

BROKEN_TIME_LINES = [
    "",
    " ",
    ",",
    "PhotoId,CreatedDtTime",
    "PhotoId,other",
    "p1",
    "p1,",
    ",2022-01-01 00:00:00",
    "#p,\t",
    " , ",
    '"p1","2022-01-01 00:00:00"',
    'p1,"04.01.2022, 16:51"',
    'p2,"open',
    "p2,2022-02-30 00:00:00",
    "p2,2024-02-29 23:59:59",
    "p2,2022-01-01 24:00:00",
    "p2,2022-01-01 23:59:60",
    "p2,2022-01-01T00:00:00",
    "p2,2022-1-1 00:00:00",
    "p3,2022-01-01",
    "p3, 2022-01-01 00:00:00",
    "p3,2022-01-01 00:00:00 ",
    "p3,2022-01-01 00:00:00.",
    "p3,2022-01-01 00:00:00.5,extra",
    "p3,2022-01-01 00:00:00.123456",
    "p3,2022-01-01 00:00:00.1234567",
    "p4,0000-01-01 00:00:00",
    "p4,1500-03-01 12:00:00",
    "p4,2022-03-13 02:30:00",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    photo_ids = ["hot"] * 12 + [f"p{i}" for i in range(20)] + ["P1", "p1 ", "", None]
    time_ids = ["hot", "", None, "🌟"] + [f"p{i}" for i in range(3, 26)]
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(2022, 3, 13, 2, 30),
        datetime(2022, 1, 31, 23, 59, 59, 999999),
    ]
    timestamps += [datetime(2022, 2, day, day % 3) for day in range(1, 9)]
    photos = [
        {
            "user_id": rng.choice([None, 1, 1, 2, 3, 2**40]),
            "photo_id": rng.choice(photo_ids),
            "filter_name": rng.choice([None, "Plain", *EDGE_CASE_STRINGS[:5]]),
            "likes": rng.choice([None, -1, 0, 7, 7, 2**33, rng.randrange(100)]),
        }
        for _ in range(150)
    ]
    times = [
        {"photo_id": rng.choice(time_ids), "created_dt": rng.choice(timestamps)}
        for _ in range(45)
    ]
    times += [{"photo_id": "hot", "created_dt": timestamp} for timestamp in timestamps]
    photo_lines = [
        f"{row['user_id']},{row['photo_id'] or ''},Plain,{row['likes']}"
        for row in photos
    ]
    time_lines = [f"{row['photo_id'] or ''},{row['created_dt'] or ''}" for row in times]
    train = generate_flights(rng, 400)
    test = generate_flights(rng, 200, extra_codes=["NEW"])
    valid_file_rows = [
        {
            "file_name": "a-sound",
            "line_no": 1,
            "data_set": "train",
            "raw_line": as_json(train[0]),
        }
    ]
    texts = [
        None,
        "",
        " a  b ",
        "a\n | b\n\t|| c\n\n|d",
        "\n|\n|",
        "a\n|  |b",
        "\r\f\v  |",
        "a \n",
        *EDGE_CASE_STRINGS,
    ]
    return {
        "flights_train": train,
        "flights_test": test,
        "flight_lines": valid_file_rows
        + build_file_line_rows(
            rng, "train", [*map(as_json, train), *MALFORMED_JSON], data_set="train"
        )
        + build_file_line_rows(
            rng, "test", [*map(as_json, test), *MALFORMED_JSON[:12]], data_set="test"
        ),
        "saved_trees": [
            node
            for model_id, depth in enumerate((0, 1, 8, 4))
            for node in tree(rng, model_id, depth)
        ],
        "photos": photos + photos[:10],
        "photo_times": times + times[:5],
        "photo_lines": build_file_line_rows(
            rng, "photos", photo_lines + MALFORMED_PHOTO_LINES
        ),
        "photo_time_lines": build_file_line_rows(
            rng, "times", time_lines + BROKEN_TIME_LINES
        ),
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    }


def generate_flights(rng: random.Random, count: int, extra_codes=()) -> list[dict]:
    """Generate flights with many tied values. Evening departures tend to be delayed; a third of rows share one ID."""

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(typical_values if rng.random() < 0.9 else [None, *edge_cases])

    rows = []
    for i in range(count):
        hour = rng.choice([0, 6, 12, 18, 21])
        day = rng.choice(
            [
                "2023-03-01",
                "2023-03-02",
                "2023-03-20",
                "2023-02-30",
                "2023-3-1",
                "2023-03-01 ",
            ]
        )
        delays = (
            [40.0, 40.5, 120.0, 900.0]
            if rng.random() < hour / 30
            else [0.0, 14.9, 15.0, 39.9]
        )
        rows.append(
            {
                "_id": sample_value(
                    ["AA_2023-03-01", f"AA_{day}_X_Y_{i}", f"BB_{day}_{i}"],
                    EDGE_CASE_STRINGS,
                ),
                "dofw": sample_value([1, 2, 10], [9, -1]),
                "carrier": sample_value(["AA", "BB", *extra_codes], EDGE_CASE_STRINGS),
                "origin": sample_value(["HUB", "HUB", "X", "Y"], EDGE_CASE_STRINGS),
                "dest": sample_value(["X", "Y", "Z", *extra_codes], EDGE_CASE_STRINGS),
                "crsdephour": sample_value([hour], [24]),
                "crsdeptime": sample_value([hour * 100.0], [math.nan, -0.0, 1e-7]),
                "depdelay": sample_value(delays, [math.nan, -3.0, -0.0]),
                "crsarrtime": sample_value([0.0, 900.0, 1500.5], [1e9, -5.0]),
                "arrdelay": sample_value([-10.0, 3.0, 77.0], [math.nan]),
                "crselapsedtime": sample_value([60.0, 61.0, 200.0], [math.nan, 0.25]),
                "dist": sample_value([float(rng.randrange(1, 60) * 50)], [0.0]),
            }
        )
    min_date_row = {**rows[0], "_id": "AA_0001-01-01_X_Y"}
    return [
        *rows,
        *rows[:20],
        min_date_row,
        dict.fromkeys(rows[0]),
        {**dict.fromkeys(rows[0]), "carrier": "NEVER_LEFT"},
    ]


def as_json(flight: dict) -> str:
    return json.dumps(
        {
            "dofW" if column == "dofw" else column: value
            for column, value in flight.items()
        }
    )


def build_file_line_rows(
    rng: random.Random, file_prefix: str, lines: list[str], **columns
) -> list[dict]:
    lines = rng.sample(lines, len(lines))
    return [
        {
            "file_name": f"{file_prefix}-{i % 4}",
            "line_no": i // 4 + 1,
            "raw_line": line,
            **columns,
        }
        for i, line in enumerate(lines)
    ]


def tree(rng: random.Random, model_id: int, max_depth: int) -> list[dict]:
    """Generate the node rows of a random, well-formed decision tree with unordered node IDs."""
    splits = [
        ("crsdephour", 12.0),
        ("crsdeptime", 0.25),
        ("crsarrtime", -0.75),
        ("crsarrtime", 12345678.95),
    ]
    splits += [
        ("crselapsedtime", 60.5),
        ("dist", 700.0),
        ("dist", 2000.0),
        ("dofw_encoded_1", 0.5),
    ]
    splits += [
        ("origin_encoded_HUB", 0.5),
        ("dest_encoded_X", 0.5),
        ("dofw_encoded_01", 0.5),
    ]
    splits = splits * 4 + [
        (f"carrier_encoded_{text}", 0.5) for text in EDGE_CASE_STRINGS
    ]
    node_ids = iter([0, *rng.sample(range(1, 2000), 2 ** (max_depth + 1))])
    nodes = []

    def build_subtree(depth: int) -> dict:
        node = {"model_id": model_id, "node_no": next(node_ids)}
        if depth == max_depth or (depth > 2 and rng.random() < 0.15):
            node |= {
                "left_child": -1,
                "right_child": -1,
                "feature": "",
                "threshold": 0.0,
            }
            node |= {"n_on_time": rng.randrange(1, 5), "n_delayed": len(nodes) % 6}
        else:
            left, right, (feature, threshold) = (
                build_subtree(depth + 1),
                build_subtree(depth + 1),
                rng.choice(splits),
            )
            node |= {"left_child": left["node_no"], "right_child": right["node_no"]}
            node |= {"feature": feature, "threshold": threshold}
            node |= {
                column: left[column] + right[column]
                for column in ("n_on_time", "n_delayed")
            }
        nodes.append(
            node | {"prediction": float(node["n_delayed"] > node["n_on_time"])}
        )
        return node

    build_subtree(0)
    return nodes
