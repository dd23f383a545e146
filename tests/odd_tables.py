"""Small input tables in which every kind of dirt is common. All of it is made up for the tests."""

import csv
import io
from datetime import date, timedelta
from random import Random

from loanmart.schemas import DECLARED_COLUMNS
from tests.rows import CSV_HEADER, make_correction, make_delivery, make_loan_history

_IDS = [
    *[None, "", " ", "007", "7", "l1", "L1 "],
    *["\u00e9", "e\u0301", "\uff5e", "\U0001d49c", 'a,"b"'],
]
_DATES = [
    *[
        None,
        "",
        " ",
        "unknown",
        "01/07/2023",
        "2023-02-30",
        "2023-13-01",
        "2023-07-01x",
    ],
    *[
        "2023-7-1",
        "2023-09",
        "2024",
        "2023-07-01 00:00:00",
        "2023-08-01T23:59",
        "\t2024-12-01 ",
    ],
    *["2023-03-31", "2024-02-29", "2022-12-01", "2024-12-02", "2025-01-01"],
]
_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "n/a",
    "-",
    "12,50",
    "0",
    "-0",
    "3.7",
    " 4",
    "6.0",
    "1e1",
    "+6",
]
_INTEGERS = [*_NUMBERS, "-1", "9999999999", "2147483647", "-2147483648"]
_AMOUNT_VALUES = [
    *_NUMBERS,
    "-100",
    "1.14",
    "3.42",
    "2.005",
    "100.",
    "25000.50",
    "6.5E+3",
]
EDGE_CASE_VALUES = {
    **dict.fromkeys(("loan_id", "customer_id"), _IDS),
    **dict.fromkeys(("loan_start_date", "snapshot_date"), _DATES),
    **dict.fromkeys(("tenure", "installment_num"), _INTEGERS),
    **dict.fromkeys(
        ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"), _AMOUNT_VALUES
    ),
}
EDGE_CASE_REMARKS = [
    *[
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        '"quoted"',
        'say "hi", twice',
        "\\",
        '\\"',
        "end\\",
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "\r\n",
        "#hash",
        "null",
        "\t",
        '\0,"\0',
    ],
    *[
        "\ufeffmark",
        "\u652f\u6255\u3044 \U0001f4b8",
        "next\u0085line\u2028",
        CSV_HEADER,
        "x" * 70_000,
    ],
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    ledger = _generate_ledger_rows(rng)
    return {
        "loan_ledger": ledger,
        "ledger_corrections": _generate_corrections(rng, ledger),
        "ledger_files": _generate_deliveries(rng, ledger),
        "label_definitions": _generate_definitions(),
        "backfill_requests": _generate_requests(),
    }


def _generate_ledger_rows(rng: Random) -> list[dict]:
    rows = []
    for i in range(90):
        arrears = [0]
        for _ in range(rng.randint(2, 12)):
            arrears.append(
                rng.choice([0, arrears[-1], arrears[-1] + 1, arrears[-1] + 1])
            )
        start = date(rng.choice([2022, 2023, 2023, 2024]), rng.randint(1, 12), 1)
        customer_id = rng.choice(["hot", f"C{i}", f"C{i // 4}"])
        tenure = rng.choice([10, 10, 6, 12])
        rows += make_loan_history(
            f"L{i}", arrears, start, customer_id=customer_id, tenure=tenure
        )
    rows = [_inject_dirty_values(rng, row, 0.04) for row in rows if rng.random() > 0.06]
    restated = [
        _inject_dirty_values(rng, row, 0.15)
        | {"received_at": row["received_at"] + timedelta(days)}
        for row in rng.sample(rows, 60)
        for days in (0, rng.choice([3, 20, 400]))
    ]
    rows += restated + rng.sample(rows, 40) + rows[:1] * 200
    rng.shuffle(rows)
    return rows


def _inject_dirty_values(rng: Random, row: dict, probability: float) -> dict:
    choices = EDGE_CASE_VALUES | {"remark": EDGE_CASE_REMARKS}
    dirty_columns = [name for name in choices if rng.random() < probability]
    return row | {name: rng.choice(choices[name]) for name in dirty_columns}


def _generate_corrections(rng: Random, ledger: list[dict]) -> list[dict]:
    kinds = [
        *["upsert"] * 6,
        "delete",
        "delete",
        " UPSERT ",
        "Delete",
        "merge",
        "\tdelete",
        None,
    ]
    labelled = [row for row in ledger if row["installment_num"] in ("5", "6")]
    targets = (
        rng.choices(labelled, k=120) + rng.choices(ledger, k=60) + labelled[:1] * 90
    )
    rows = []
    for change_id, target in zip(rng.sample(range(1_000), len(targets)), targets):
        restated = {
            "overdue_amt": rng.choice([0, 200]),
            "installment_num": rng.randint(5, 7),
        }
        values = _inject_dirty_values(rng, target | restated, 0.05)
        rows.append(
            make_correction(change_id, rng.choice(kinds), rng.randint(1, 4), **values)
        )
    return rows + rng.sample(rows, 30)


def _generate_deliveries(rng: Random, ledger: list[dict]) -> list[dict]:
    record = "L1,C1,2023-01-01,10,6,1000,100,100,0,400,2023-07-01"
    csv_texts = [
        *[
            "",
            "\ufeff",
            " \n\n  ",
            CSV_HEADER,
            f"\ufeff\n  \r\n{CSV_HEADER.upper()}\r\n\r\n{record}\r\n",
        ],
        f"{CSV_HEADER}\n{record}\n{CSV_HEADER}\nL2,C2\n{record},surplus\n,,,,,,,,,,\n\t\n",
        f'{CSV_HEADER}\nsay "hi",back\\,2023,1,2147483648,1e3,NaN, 5,"",+7,"2023-7-1"',
        f"{CSV_HEADER},branch,BRANCH,,Late_Fee\n{record},first,second,,NaN\n{record},,,, 2.5",
        f"{CSV_HEADER},tenure\n{record},10",
        f" {CSV_HEADER}\n{record}",
        f"{CSV_HEADER}\n{record}".replace(",", ";"),
    ]
    for _ in range(12):
        columns = [
            *DECLARED_COLUMNS,
            *rng.sample(["branch", "late_fee", "note"], rng.randint(0, 3)),
        ]
        rng.shuffle(columns)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            columns,
            restval=rng.choice(["", "1.5", "North, upper"]),
            extrasaction="ignore",
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        writer.writerows(rng.sample(ledger, rng.randint(1, 20)))
        csv_texts.append(buffer.getvalue())
    return [
        make_delivery(file_id, text)
        for file_id, text in enumerate(csv_texts + csv_texts[-2:])
    ]


def _generate_definitions() -> list[dict]:
    pairs = [(30, 6), (30, 6), (120, 6), (0, 0), (None, 3), (60, None)]
    return [
        {"definition_id": definition_id, "min_dpd": min_dpd, "at_mob": at_mob}
        for definition_id, (min_dpd, at_mob) in enumerate(pairs)
    ]


def _generate_requests() -> list[dict]:
    ranges = [
        *[
            ("2023-01-15", "2023-03-31"),
            ("2023-01-15", "2023-03-31"),
            ("2024-05-20", "2024-05-07"),
        ],
        *[
            ("2024-11-30", "2025-2-1"),
            ("2024-02-01", "2024-01-31"),
            ("2023-02-30", "2023-06-01"),
        ],
        *[
            (" 2023-01-01", "2023-02-01"),
            ("2023-01", "2023-02-01"),
            ("2023-01-01", "2023-02-01\n"),
        ],
        *[(None, "2023-02-01"), ("2023-01-01", "")],
    ]
    return [
        {"request_id": request_id, "start_date": start, "end_date": end}
        for request_id, (start, end) in enumerate(ranges)
    ]
