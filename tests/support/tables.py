"""Builders for two small test datasets: one with empty tables and one with edge-case rows.

All data is synthetic, and much of it is intentionally malformed.
"""

from __future__ import annotations

import codecs
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.config import (
    CLAIM_COLUMNS,
    DEFAULT_KINDS,
    DENIAL_COLUMNS,
    SUBMISSION_COLUMNS,
)

_TYPES = {
    "id": pa.int64(),
    "bytes": pa.int64(),
    "no": pa.int32(),
    "at": pa.timestamp("us"),
    "date": pa.date32(),
    "day": pa.date32(),
    "service": pa.date32(),
    "charge": pa.decimal128(18, 2),
    "content": pa.binary(),
    "codes": pa.list_(pa.string()),
    "accepted": pa.bool_(),
    "electronic": pa.bool_(),
    "batch_no": pa.string(),
}
_COLUMNS = {
    "landed_files": "file_id practice_id site_id folder file_name modified_at raw_content",
    "plain_files": "file_id site_id file_name raw_content",
    "folder_polls": "site_id folder poll_no polled_at file_name size_bytes",
    "later_polls": "site_id folder poll_no polled_at file_name size_bytes",
    "export_requests": "request_id site_id folder report_name start_text end_text requested_at accepted",
    "upload_attempts": "attempt_id site_id folder object_name attempt_no started_at local_bytes remote_bytes "
    "error_text",
    "claims": "claim_id practice_id site_id patient_id payer_id claim_created_date date_of_service procedure_code "
    "status total_charge note replaces_claim_id entered_at",
    "submissions": "claim_id site_id payer_id claim_created_date submission_date batch_no electronic entered_at",
    "denials": "site_id claim_id patient_id payer_id denial_day date_of_service denial_type denial_level "
    "procedure_codes total_charge reason entered_at",
    "payers": "payer_id payer_name payer_class",
    "practices": "practice_id practice_name",
}
# Look up each column's type by its full name, then by its suffix, defaulting to string.
SCHEMAS = {
    table: pa.schema(
        (name, _TYPES.get(name) or _TYPES.get(name.split("_")[-1], pa.string()))
        for name in names.split()
    )
    for table, names in _COLUMNS.items()
}

SITES = (-3, 1, 2, 4, 7)
RUN_FOLDERS = ("01012023", "02292024", "12292025", "12312025", "01022026", "01042026")
INVALID_RUN_FOLDERS = (
    "02302026",
    "01022026/cleaned",
    "0102202",
    "01022026 - Copy",
    "٠١٠٢٢٠٢٦",
)
REPORT_FILE_NAMES = (
    "export.csv",
    "_a.csv",
    ".hidden.csv",
    "a:b.csv",
    "[x]*{y}.csv",
    "100%20 #.csv",
    "é\\'.csv",
    ".csv",
)
OTHER_FILE_NAMES = (
    "Z.csv",
    "upper.CSV",
    "x.csv.crdownload",
    "y.CRDOWNLOAD",
    "notes.txt",
)

_BANNERS = {
    "claims": [
        "Scale_data_report",
        '" Scale_data_report ",x',
        "NAME : Scale_data_report,,",
        "Scale_data_report",
    ],
    "denials": ["REPORT NAME : Denials Report", "Submission Denials", 'Denials "open'],
    "submissions": ["Submission Date_Custom", "Denials: Submission"],
    "other": ["", "Denials run 10:30", '"A, Denials"', "denials", '"never closed'],
}
_HEADERS = {
    "claims": CLAIM_COLUMNS,
    "denials": DENIAL_COLUMNS,
    "submissions": SUBMISSION_COLUMNS,
}
_EDGE_CASE_COLUMN_NAMES = [
    "",
    "status",
    "Status",
    " note",
    "site_id",
    "run_date",
    "kind",
    "file_name",
]
_EDGE_CASE_COLUMN_NAMES += ["a.b", "x`y", 'q"\r\nr', "NA"]
# Names used internally by Spark or the library, or with special meaning in SQL.
_RESERVED_COLUMN_NAMES = "_corrupt_record,_metadata,_record,_positions,${x},*,step,row,count,position,cell,n_rows,practice_id"
_TEXTS = [
    *(
        "",
        " ",
        "NA",
        " N/A ",
        "null",
        "Null",
        "open",
        "open ",
        "\u3000OPEN ",
        "\u200bx",
        "a,b",
        '5" wide',
    ),
    *(
        '"',
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\n",
        "back\\",
        "#1",
        "reçu 👍",
        "\uffee",
        "\x1cx\x85",
    ),
]
_CELL_VALUES = {
    "id": ["1", "2", "3", "4", "5", "6", "007", " 2 ", "", "-1", "1.0", "1" * 19, "١"],
    "date": [
        "01/01/2023",
        "06/30/2023",
        "07/01/2023",
        "12/30/2025",
        "01/04/2026",
        "02/30/2024",
        "1/2/2024",
        "NA",
    ],
    "charge": ["12.50", "12.5", "-0.01", "007", "1e3", "1.", "1.234", "", " 3 "],
    "no": ["007", "+8", " 9"],
    "electronic": ["true", "FALSE", "True", ""],
}
_CELL_VALUES["day"] = _CELL_VALUES["service"] = [*_CELL_VALUES["date"], "01/01/1500"]
_DAYS = [
    None,
    *map(
        date.fromisoformat,
        "2022-12-31 2023-01-01 2023-01-31 2023-02-01 2023-06-30 2023-07-01".split(),
    ),
]
_DAYS += map(
    date.fromisoformat,
    "2024-02-29 2024-12-31 2025-01-01 2025-12-31 2026-01-03 2026-01-04".split(),
)
_CHARGES = [None, *map(Decimal, ("0", "-5.25", "12.5", "100", "9999999999999999.99"))]
_DATE_BOUNDS = [
    None,
    "",
    "13012023",
    "1012023",
    "12312022",
    "01012023",
    "06302023",
    "07012023",
    "12312023",
    "01032026",
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def awkward_tables(seed: int) -> dict[str, list[tuple]]:
    random = Random(seed)
    landed_files = _generate_landed_files(random)
    return {
        "landed_files": landed_files,
        "plain_files": [
            (
                10 * site_id + index,
                site_id,
                name,
                _generate_file_content(random, "claims", has_banner=False),
            )
            for site_id in SITES
            for index, name in enumerate(
                random.sample(REPORT_FILE_NAMES + OTHER_FILE_NAMES, 3)
            )
        ],
        "folder_polls": _add_duplicates(random, _polls(random, landed_files)),
        **_generate_log_tables(random),
        **_generate_portal_tables(random),
        "later_polls": [
            (*row[:3], row[3] + timedelta(days=9), *row[4:])
            for row in _polls(random, landed_files[::2])
        ],
    }


def _generate_landed_files(random: Random) -> list[tuple]:
    files = []
    file_ids = iter(random.sample(range(1000), 1000))
    for site_id in SITES:
        for folder in [
            *random.sample(RUN_FOLDERS, 4),
            random.choice(INVALID_RUN_FOLDERS),
        ]:
            names = random.sample(
                REPORT_FILE_NAMES, random.choice([2, 8, 8, 8])
            ) + random.sample(OTHER_FILE_NAMES, 1)
            kinds = [
                "claims",
                "denials",
                "submissions",
                *random.choices([*_BANNERS, "claims"], k=6),
            ]
            for name, kind in zip(names, kinds, strict=False):
                files.append(
                    (
                        next(file_ids),
                        site_id % 3,
                        site_id,
                        folder,
                        name,
                        _random_timestamp(random),
                        _generate_file_content(random, kind),
                    )
                )
    reserved_names_content = f"Scale_data_report\n{_RESERVED_COLUMN_NAMES}\n{_RESERVED_COLUMN_NAMES}\n".encode()
    return [
        *files,
        (
            next(file_ids),
            2,
            8,
            RUN_FOLDERS[-2],
            "loaded.csv",
            datetime(2026, 1, 2),
            reserved_names_content,
        ),
    ]


def _generate_file_content(random: Random, kind: str, has_banner: bool = True) -> bytes:
    header = list(_HEADERS.get(kind) or random.choice(list(_HEADERS.values())))
    if random.random() < 0.4:
        header = random.sample(header, random.randint(1, len(header))) + random.sample(
            _EDGE_CASE_COLUMN_NAMES, random.randint(0, 3)
        )
    rows = [
        [
            random.choice(_CELL_VALUES.get(name.split("_")[-1], _TEXTS))
            for name in header
        ]
        for _ in range(random.randint(0, 6))
    ]
    rows = _add_duplicates(
        random, [row[: random.choice([1, 2, *[99] * 8])] for row in rows]
    )
    rows += [[f"{row[0]} ", *row[1:]] for row in rows[:1]] + [header] * (
        random.random() < 0.1
    )
    lines = [
        ",".join(_format_csv_cell(random, cell) for cell in row)
        for row in [header, *rows]
    ]
    lines.insert(random.randint(0, len(lines)), random.choice(["", " \t"]))
    line_ending = random.choice(["\n", "\r\n", "\r"])
    text = line_ending.join(
        [random.choice(_BANNERS[kind])] * has_banner + lines
    ) + random.choice(["", line_ending])
    if random.random() < 0.85:
        return random.choice([b"", codecs.BOM_UTF8]) + text.encode()
    malformed_texts = [
        f'{text}{line_ending}"cut',
        f"{text}{line_ending}{',' * 20}",
        text.split(line_ending)[0] * has_banner,
        "",
        "\ufeff",
    ]
    return random.choice(
        [
            *map(str.encode, malformed_texts),
            text.encode("utf-16"),
            text.encode() + b"\n\xe9",
            b"\xff\n",
        ]
    )


def _format_csv_cell(random: Random, cell: str) -> str:
    needs_quotes = cell.startswith('"') or any(char in cell for char in ",\r\n")
    if not needs_quotes and random.random() < 0.8:
        return cell
    return '"' + cell.replace('"', '""') + '"' + random.choice(['x"', *[""] * 30])


def _polls(random: Random, landed_files: list[tuple]) -> list[tuple]:
    rows = []
    for site_id, folder in sorted(
        {file[2:4] for file in landed_files} | {(9, "01032026")}
    ):
        names = [file[4] for file in landed_files if file[2:4] == (site_id, folder)]
        poll_numbers = sorted(
            random.sample(range(60, 68), random.choice([1, 2, 5, 8, 8]))
        )
        polled_at, is_stable = _random_timestamp(random), random.random() < 0.6
        for poll_no in poll_numbers:
            polled_at += timedelta(seconds=random.choice([0.5, 3, 3000]))
            listed_names = [
                name
                for name in names
                if random.random() < 0.8 or (is_stable and poll_no > poll_numbers[0])
            ]
            sizes = {
                name: 5 if is_stable else random.choice([None, 0, 0, 0, 0, 7])
                for name in listed_names
            }
            rows += [
                (site_id, folder, poll_no, polled_at, *entry)
                for entry in (sizes or {None: None}).items()
            ]
    return rows


def _generate_log_tables(random: Random) -> dict[str, list[tuple]]:
    choice, ids = random.choice, count()

    def random_run_key() -> tuple[int, str]:
        return choice(SITES), choice(RUN_FOLDERS + INVALID_RUN_FOLDERS[:1])

    report_names = [*(kind.report_name for kind in DEFAULT_KINDS), "Aging"]
    object_names = [*(kind.object_name for kind in DEFAULT_KINDS), "Denials_Report.csv"]
    requests = [
        (
            next(ids),
            *random_run_key(),
            choice(report_names),
            choice(_DATE_BOUNDS),
            choice(_DATE_BOUNDS),
            _random_timestamp(random),
            choice([True, True, False, None]),
        )
        for _ in range(900)
    ]
    remote_sizes = [5, 5, 4, None]
    attempts = [
        (
            next(ids),
            *random_run_key(),
            choice(object_names),
            choice([1, 2]),
            _random_timestamp(random),
            5,
            choice(remote_sizes),
            choice([None, None, ""]),
        )
        for _ in range(200)
    ]
    return {
        "export_requests": requests,
        "upload_attempts": _add_duplicates(random, attempts),
    }


def _generate_portal_tables(random: Random) -> dict[str, list[tuple]]:
    choice = random.choice
    id_pool = [None, 1, 2, 3]
    text_pool = [None, *_TEXTS]
    code_pool = [None, "NA", "007", " 007", "7"]

    def make_claim(claim_id: int) -> tuple:
        service_fields = choice(_DAYS[:3]), choice(code_pool)
        replaces_claim_id = choice(
            [None, None, None, claim_id - 1, claim_id - 2, claim_id, claim_id + 1, -5]
        )
        foreign_keys = (
            choice([0, 1, 5]),
            SITES[claim_id % 5],
            choice(id_pool[:3]),
            choice(id_pool),
        )
        details = (
            choice(text_pool),
            choice(_CHARGES),
            choice(text_pool),
            replaces_claim_id,
        )
        return (
            claim_id,
            *foreign_keys,
            choice(_DAYS),
            *service_fields,
            *details,
            _random_timestamp(random),
        )

    def make_submission(claim_id: int) -> tuple:
        details = (
            choice(id_pool),
            choice(_DAYS),
            choice(_DAYS),
            choice(text_pool),
            choice([None, True, False]),
        )
        return (
            claim_id,
            choice([SITES[claim_id % 5]] * 3 + [1]),
            *details,
            _random_timestamp(random),
        )

    def make_denial(claim_id: int | None) -> tuple:
        procedure_codes = choice(
            [None, *(random.choices([*code_pool, *"ABCDEF"], k=n) for n in range(4))]
        )
        details = (
            choice(text_pool),
            choice([None, "claim", " Charge"]),
            procedure_codes,
            choice(_CHARGES),
            choice(text_pool),
        )
        foreign_keys = (
            SITES[(claim_id or 0) % 5],
            claim_id,
            choice(id_pool),
            choice(id_pool),
        )
        return (
            *foreign_keys,
            choice(_DAYS),
            choice(_DAYS),
            *details,
            _random_timestamp(random),
        )

    return {
        "claims": _add_duplicates(
            random, [make_claim(claim_id) for claim_id in range(200)]
        ),
        "submissions": _add_duplicates(
            random,
            [make_submission(choice([5, random.randrange(220)])) for _ in range(400)],
        ),
        "denials": _add_duplicates(
            random,
            [
                make_denial(choice([None, 5, *random.sample(range(220), 4)]))
                for _ in range(200)
            ],
        ),
        "payers": [
            (1, " Payer, one", " Commercial "),
            (2, "NA", "N/A"),
            (8, "Unused", None),
        ],
        "practices": [(0, "Same name"), (1, "Same name")],
    }


def _random_timestamp(random: Random) -> datetime:
    """Return a timestamp from a pool small enough to produce ties.

    One value falls in the daylight saving time gap of the test time zone.
    """
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 12, 31, 23, 59, 59, 999999),
        datetime(2026, 1, 1),
    ]
    return random.choice(
        [
            *timestamps,
            datetime(2026, 1, 2, 6, 0, 0, 500000),
            datetime(2026, 1, 3),
            datetime(2026, 1, 4),
        ]
    )


def _add_duplicates(random: Random, rows: list) -> list:
    rows_with_duplicates = rows + random.sample(rows, (len(rows) + 3) // 4)
    random.shuffle(rows_with_duplicates)
    return rows_with_duplicates
