"""Generators for small test tables of edge-case values. All data, including the malformed CSV text, is synthetic."""

from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tiercast.layout import PHONE_LAYOUT

NAN, INF = float("nan"), float("inf")
FLOAT_COLUMNS = ("clock_ghz", "depth_mm", "screen_h", "screen_w")
MAKERS = ["Hot"] * 4 + ["hot", "Hot ", "", None, "caf\u00e9", "cafe\u0301", "NA"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    'a "b", c',
    "a\nb",
    "a\r\nb\rc",
    "back\\",
    '"',
    "\t電池📱",
    "#x",
    "x" * 30_000,
]
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "NA",
        " NA",
        '"NA"',
        '""',
        "nan",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        "1_0",
        "٣",
        "-",
        ".",
        "1.2.3",
    ],
    *[
        " 7 ",
        "\t7",
        '" 7"',
        '"7" ',
        "+7",
        "-0",
        "7.",
        ".5",
        "1E2",
        "1e",
        '7"',
        '"7',
        '"a,b"',
        '"a""b"',
        "1,2",
        "true",
    ],
]
COLUMN_TYPES = {
    **{
        name: pa.float64() if name in FLOAT_COLUMNS else pa.int64()
        for name in PHONE_LAYOUT.columns
    },
    **dict.fromkeys(["sent_at", "revised_at", "predicted_at"], pa.timestamp("us")),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def write_edge_case_tables(output_dir, empty=False):
    """Write each table as Parquet. If ``empty`` is true, only ``saved_models`` contains rows."""
    rng = Random(7)
    tables = {
        "phones": generate_phones(rng),
        "phone_revisions": generate_revisions(rng),
        "phone_requests": generate_requests(rng),
        "past_predictions": predictions(rng),
        "train_lines": generate_csv_lines(rng, PHONE_LAYOUT.columns),
        "score_lines": generate_csv_lines(rng, ("id", *PHONE_LAYOUT.features)),
        "saved_models": saved_models(rng),
        "embeddings": generate_embeddings(rng),
    }
    for name, rows in tables.items():
        table = pa.table(
            {
                column: pa.array(
                    [row[column] for row in rows], COLUMN_TYPES.get(column)
                )
                for column in rows[0]
            }
        )
        pq.write_table(
            table[:0] if empty and name != "saved_models" else table,
            f"{output_dir}/{name}.parquet",
        )


def generate_features(rng, dirty=0.012):
    row = {name: rng.randrange(9) for name in PHONE_LAYOUT.features}
    row |= {
        "ram": rng.randrange(256, 4000),
        "gsm": 1,
        "n_cores": 4,
        "screen_w": rng.choice([0.0, -0.0, 0.1]),
    }
    for name in PHONE_LAYOUT.features:
        if rng.random() < dirty:
            row[name] = rng.choice(
                [None, NAN, INF, -INF] if name in FLOAT_COLUMNS else [None, None, 10**6]
            )
    return row


def generate_labelled_row(rng):
    row = generate_features(rng)
    label = (
        min((row["ram"] or 0) // 1000, 3)
        if rng.random() < 0.9
        else rng.choice([None, -1, 10, 4, 0, 3])
    )
    return {"maker": rng.choice(MAKERS), **row, "price_range": label}


def generate_timestamp(rng):
    """Return a timestamp in one of three months, often on the night North American daylight saving time starts."""
    return datetime(2025, 3, 9) + timedelta(
        days=rng.choice([0, 0, 22, 23, 90]), minutes=30 * rng.randrange(8)
    )


def generate_phones(rng):
    rows = [generate_labelled_row(rng) for _ in range(300)]
    rows += [row | {"price_range": 2} for row in rows[:12]]
    rows += [
        rows[20] | {"depth_mm": depth, "price_range": None} for depth in (None, NAN)
    ]
    return [{"phone_id": 2 * i, **row} for i, row in enumerate(rows)][::-1]


def generate_revisions(rng):
    rows = [
        {
            "revision_id": i,
            "phone_id": rng.randrange(570, 660),
            "revised_at": generate_timestamp(rng),
            **generate_labelled_row(rng),
        }
        for i in range(120)
    ]
    return rows + rows[:12]


def generate_requests(rng):
    rows = [
        {
            "id": rng.randrange(150),
            "maker": rng.choice(MAKERS),
            "sent_at": rng.choice([generate_timestamp(rng)] * 9 + [None]),
        }
        | dict(reversed(generate_features(rng).items()))
        | {"remarks": rng.choice(EDGE_CASE_STRINGS)}
        for _ in range(400)
    ]
    rows += [
        rows[30] | {"depth_mm": depth, "screen_w": zero}
        for depth, zero in ((None, 0.0), (NAN, -0.0))
    ]
    rows += [
        rows[31] | {"maker": maker, "remarks": text}
        for maker, text in (("", None), (None, ""), ("", ""))
    ]
    rows += [
        rows[32] | {"touch": touch, "nfc": nfc} for touch, nfc in ((None, 1), (1, None))
    ]
    return rows + rows[:12]


def predictions(rng):
    rows = [
        {
            "phone_id": rng.choice([0, rng.randrange(700)]),
            "model_name": rng.choice(["a", "A", "a ", ""]),
            "predicted": rng.choice([0, 1, 1, 2, 3, 12, None]),
            "predicted_at": rng.choice([generate_timestamp(rng)] * 9 + [None]),
        }
        for _ in range(600)
    ]
    rows += [row | {"model_name": f"twin of {row['model_name']}"} for row in rows]
    return [
        *rows,
        {
            "phone_id": -1,
            "model_name": "unknown phones only",
            "predicted": 1,
            "predicted_at": None,
        },
    ]


def generate_csv_lines(rng, columns):
    files = {
        "b.csv": generate_csv_file(rng, columns, 200),
        "B 100%+é/=*.csv": generate_csv_file(
            rng, [*reversed(columns), "flag", "note", "ram", "spare", ""], 100
        ),
        "_quoted.csv": generate_csv_file(rng, columns, 60, quoted=True),
        "": generate_csv_file(rng, PHONE_LAYOUT.features, 60),
        "other case.csv": generate_csv_file(
            rng, [name.replace("ram", "RAM") for name in columns if name != "blue"], 60
        ),
        "truth values.csv": [
            "flag,padded,mixed",
            "TRUE, true,1",
            '"false",false,true',
            "NA",
        ],
        "header only.csv": generate_csv_file(rng, columns, 0),
        "blank.csv": [" "],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def generate_csv_file(rng, columns, n_lines, quoted=False):
    header = ",".join(f'"{name}"' if quoted else name for name in columns)
    lines = ["", "  ", header]
    for i in range(n_lines):
        row = generate_features(rng, dirty=0)
        row["id"] = rng.choice([i] * 8 + ["4.0", " 5 ", 2**63])
        row["price_range"] = rng.choice([row["ram"] // 1000] * 8 + ["3.0", "2.5", "7"])
        row |= {"flag": rng.choice(["TRUE", "false", ""]), "note": '"x, ""y"""'}
        fields = [str(row.get(name, "")) for name in columns]
        if i % 3 == 0:
            fields[rng.randrange(len(fields))] = EDGE_CASE_FIELDS[
                i // 3 % len(EDGE_CASE_FIELDS)
            ]
        line = ",".join(fields)
        corruptions = [
            [line, line],
            [line, ""],
            [line[:25]],
            [line + ","],
            [header],
            [",,,"],
            ["\t"],
        ]
        lines += rng.choice([[line]] * 12 + corruptions)
    return lines


def saved_models(rng):
    def build_model(name, features, classes):
        """Build a linear model whose last two classes always have equal scores."""
        weights = [[rng.gauss() for _ in features] for _ in classes[1:]]
        return {
            "artifact": name,
            "model_name": "linear",
            "target": "price_range",
            "selection_metric": "accuracy",
            "features": list(features),
            "means": [2000.0 if feature == "ram" else 4.0 for feature in features],
            "scales": [900.0 if feature == "ram" else 2.5 for feature in features],
            "classes": classes,
            "intercepts": [0.0] * len(classes),
            "weights": [*weights, weights[-1]],
        }

    small_model = build_model("small", ["ram", "blue"], [0, 1, 2, 3])
    current_model = build_model("current", PHONE_LAYOUT.features[:-2], [0, 2, 3])
    return [
        current_model,
        build_model("previous", sorted(PHONE_LAYOUT.features), [0, 1, 2, 3]),
        small_model,
        small_model | {"artifact": "Small"},
    ]


def generate_embeddings(rng):
    vectors = [[rng.gauss() for _ in range(4)] + [0.1] for _ in range(40)]
    vectors += [None, [], [1.0], [None, 2.0, NAN, INF]]
    vectors += [[3.0, 1.0, 4.0, 1.0, 0.1, 9.0], [3.0, 7.0, 1.0, 8.0, 0.1, 2.0, 1.0]]
    return [
        {"vec_id": i, "embedding": vector, "label": i % 2}
        for i, vector in enumerate(vectors)
    ]
