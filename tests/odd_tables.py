"""Small synthetic input tables covering nulls, duplicates, ties, extreme values and malformed text."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from outlay.queries import inputs
from tests.helpers import (
    BRONZE_SCHEMA,
    CORRECTIONS_SCHEMA,
    HEADER,
    LINEAGE_FIELDS,
    LINES_SCHEMA,
    DEFAULT_SILVER_ROW,
    SILVER_SCHEMA,
)

LEGACY_SCHEMA = pa.schema(
    [
        ("expenseid", pa.int64()),
        ("date", pa.date32()),
        *((name, pa.string()) for name in ("vendor", "category", "items")),
        ("quantity", pa.int32()),
        ("cost", pa.float64()),
        ("remarks", pa.string()),
        *LINEAGE_FIELDS,
    ]
)
SCHEMAS = {
    inputs.REPORT_LINES: LINES_SCHEMA,
    inputs.BRONZE: BRONZE_SCHEMA,
    inputs.LATE: pa.schema(reversed(list(BRONZE_SCHEMA))),
    inputs.RESTATED: BRONZE_SCHEMA,
    inputs.LEGACY: LEGACY_SCHEMA,
    inputs.CORRECTIONS: CORRECTIONS_SCHEMA,
    inputs.SILVER: SILVER_SCHEMA,
}

SHARED_COLUMN_VALUES = {
    "expenseid": [
        None,
        None,
        None,
        -70,
        -64,
        -1,
        0,
        63,
        64,
        127,
        2**40,
        2**62,
        *range(1, 60),
    ],
    "category": [
        None,
        "",
        "  ",
        "Travel",
        "Travel",
        " travel ",
        "Trvael",
        "\ttravel",
        "off-site  EVENTS",
        "éTÉ",
        "a",
    ],
    "items": [
        None,
        "",
        "--",
        "pen",
        "Pen",
        "red gel pen, box",
        "box red gel pen",
        "big red gel pen box",
        "café 2",
    ],
    "vendor": [
        None,
        "",
        "?!",
        "Travel",
        "Northline",
        "NORTH-LINE",
        "Northlne",
        "Nörthlines",
        "Northlines",
        "Nortlne",
    ],
    "remarks": [
        None,
        "",
        "  ",
        "null",
        "N/A",
        'say "hi", then\\',
        "領収書 👍",
        "long, " * 4000,
    ],
    "source_file": ["ExpenseReport_2024.csv", "ExpenseReport_undated.csv"],
    "report_year": [None, 2021, 2023, 2024, 2024, 2025],
    "ingestion_timestamp": [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 1, 1),
    ],
}
RAW_COLUMN_VALUES = SHARED_COLUMN_VALUES | {
    "cost": [
        None,
        "",
        " ",
        "$",
        "20",
        "$1,234.50",
        "-$9.10",
        " 3.455 ",
        ".5",
        "5.",
        "+0.00005",
        "12,50",
        "(5.00)",
    ]
    + [
        "NaN",
        "1e3",
        "1.2.3",
        "\t7",
        "٣",
        "999999999999.99995",
        "1000000000000",
        "0000000000000001.5",
    ],
    "quanitity": [
        None,
        "",
        "1",
        "3",
        "0",
        "-2",
        "+2",
        " 3 ",
        "1.5",
        "two",
        "\t1",
        "2147483647",
        "2147483648",
    ],
    "date": [
        None,
        "",
        "2024-02-29",
        " 2024-03-01 ",
        "2023-02-29",
        "2024-1-5",
        "01/05/2024",
        "13/45/2024",
        "1/5/2024",
    ]
    + ["2024", "2024-03-01T10", "1582-10-10", "9999-12-31", "0000-01-01", "pending"],
}
DAYS = [
    None,
    date(1970, 1, 1),
    date(2052, 3, 14),
    date(2025, 2, 1),
    date(2021, 6, 1),
] + [
    date(2023, 11, 25) + timedelta(days)
    for days in (0, 1, 3, 4, 7, 11, 29, 30, 36, 37, 40, 70, 96, 160)
]
TYPED_COLUMN_VALUES = SHARED_COLUMN_VALUES | {
    "date": DAYS,
    "quantity": [None, 0, -1, 1, 1, 3, 7],
}
COSTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "-4.5",
            "0.0049",
            "0.07",
            "2",
            "2",
            "2",
            "2",
            "3.0001",
            "10",
            "10.0001",
            "1000",
        ],
    ),
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "-9.99", "0.07", "2", "2", "2", "10.01", "1000", "98765.43"]),
]


def _generate_rows(rng, column_values, count):
    """Generate ``count`` random rows, then add duplicates of one row to make up a third of the result."""
    rows = [
        {name: rng.choice(options) for name, options in column_values.items()}
        for _ in range(count)
    ]
    complete_row = next(
        row for row in rows if None not in row.values() and len(row["remarks"]) < 100
    )
    rows += [complete_row] * (count // 2)
    rng.shuffle(rows)
    return rows


def _generate_silver_rows(rng):
    column_values = TYPED_COLUMN_VALUES | {
        "cost": COSTS,
        "total_cost": AMOUNTS,
        "remarks": [*SHARED_COLUMN_VALUES["remarks"][1:], "a\r\nb\rc\n"],
    }
    overrides = [
        {"report_year": 2018, "category": name, "cost": None, "total_cost": None}
        for name in ("A", "B", None)
    ]
    overrides += [{"report_year": 2019, "category": name} for name in ("A", None)]
    overrides += [
        {"items": "licence", "date": date(2023 + offset // 12, offset % 12 + 1, 28)}
        for offset in (9, 10, 11, 12, 14)
    ]
    overrides += [
        {"items": "server", "expenseid": expense_id, "total_cost": Decimal(500)}
        for expense_id in (700, 700, 701, None)
    ]
    overrides += [
        {"expenseid": 500 + day, "date": date(2024, 5, day)}
        for day in (1, 4, 7, 7, 10, 14)
    ]
    return _generate_rows(rng, column_values, 900) + [
        DEFAULT_SILVER_ROW | override for override in overrides
    ]


def _generate_corrections(rng):
    column_values = RAW_COLUMN_VALUES | {
        "changed_at": [datetime(2026, 3, day) for day in (1, 2, 3)],
        "change_type": [
            "upsert",
            "upsert",
            "upsert",
            "delete",
            "DELETE",
            "merge",
            None,
        ],
    }
    rows = [
        row | {"change_id": change_id}
        for change_id, row in enumerate(_generate_rows(rng, column_values, 80))
    ]
    return rows + rows[::7]


def _format_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_report_lines(rng):
    headers = {
        "raw/unit_1000/ExpenseReport_2024.csv": HEADER,
        "raw/unit_1001/ExpenseReport_2024.csv": "\N{BYTE ORDER MARK}" + HEADER.upper(),
        "raw/a b+c%2F=é[1]/ExpenseReport_2023.csv": '"Vendor","Cost, net",Cost,cost,Quantity,ExpenseID,Category',
        "raw/unit_2022/ExpenseReport_undated.csv": HEADER + ",Quantity",
        "_ExpenseReport_202512.txt": "Items, Date,,Cost",
    }
    reports = {"raw/ExpenseReport_2026.csv": [HEADER]}
    reports["raw/typed_2020.csv"] = [
        "a,b,c,d,e",
        "1,2147483648,1.,2024-02-29,",
        "-2,+3,99999999999999999999,,",
    ]
    for path, header in headers.items():
        header_without_bom = header.lstrip("\N{BYTE ORDER MARK}")
        column_names = [
            name.lower().replace("quantity", "quanitity")
            for name in next(csv.reader([header_without_bom]))
        ]
        lines = [
            _format_csv_line(
                [row.get(name, "x") for name in column_names],
                rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            )
            for row in _generate_rows(rng, RAW_COLUMN_VALUES, 30)
        ]
        reports[path] = [
            header,
            *lines,
            "",
            "   ",
            "\t",
            ",,,",
            "7,short",
            "#8," * 12,
            header_without_bom,
        ]
    rows = [
        {"file_path": path, "line_no": 3 * index + 2, "line_text": text}
        for path, lines in reports.items()
        for index, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def build_tables(seed=0):
    rng = random.Random(seed)
    valid_values = {
        "report_year": [2022],
        "cost": [None, "$2"],
        "quanitity": ["1"],
        "date": [None, "2022-01-01"],
    }
    bronze_rows = _generate_rows(rng, RAW_COLUMN_VALUES, 300) + _generate_rows(
        rng, RAW_COLUMN_VALUES | valid_values, 30
    )
    unchanged_rows = [row for row in bronze_rows if row["report_year"] in (None, 2024)][
        5:
    ]
    legacy_costs = [
        None,
        3.455,
        1.00005,
        -0.00005,
        1e-7,
        1e12,
        999999999999.5,
        float("nan"),
        float("-inf"),
    ]
    return {
        inputs.REPORT_LINES: _generate_report_lines(rng),
        inputs.BRONZE: bronze_rows,
        inputs.LATE: _generate_rows(
            rng, RAW_COLUMN_VALUES | {"report_year": [None, 2025, 2026]}, 60
        )
        + bronze_rows[:20],
        inputs.RESTATED: _generate_rows(
            rng, RAW_COLUMN_VALUES | {"report_year": [None, 2024, 2027]}, 20
        )
        + unchanged_rows,
        inputs.LEGACY: _generate_rows(
            rng, TYPED_COLUMN_VALUES | {"cost": legacy_costs}, 80
        ),
        inputs.CORRECTIONS: _generate_corrections(rng),
        inputs.SILVER: _generate_silver_rows(rng),
    }


def write(output_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            inputs.table_path(output_dir, name),
        )
    return str(output_dir)
