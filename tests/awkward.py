"""A small snapshot of edge-case rows. All data, including the malformed text, is synthetic."""

import csv
from datetime import date, datetime, timedelta

from tests.support import to_csv_text, make_file_rows, make_measures, sale
from tillhouse.model import FIELDS

NIGHT_1 = datetime(2024, 3, 10, 2, 30)
NIGHT_2 = datetime(2024, 3, 11, 23, 59, 59, 999999)

_FIELD_VARIANTS = {
    "unit_price": [
        *(
            "1.005",
            "-1.005",
            " 41.30 ",
            "+18.2",
            "1.25e1",
            "125E-1",
            "5.",
            ".5",
            "0",
            "9.995",
        ),
        *(
            "99999999.994",
            "99999999.995",
            "1e8",
            "1e400",
            "12,50",
            "1 2",
            "\t5",
            "5\n",
            "５",
        ),
        *(
            ".",
            "-",
            " ",
            "0x10",
            "1d",
            "Infinity",
            "1_000",
            "1;2",
            "9" * 4000,
            "NA",
            "",
            None,
        ),
    ],
    "quantity": [
        "2.5",
        "-2.5",
        "7.0",
        "10.4",
        "2147483647.4",
        "2147483647.5",
        "-2147483648",
    ],
    "rating": ["99.94", "99.95", "10", "3.95", "none", "None"],
    "gross_margin_percentage": ["999.994", "-999.995", "4.76%"],
    "sale_date": [
        *("02/29/2024", "2/29/2023", "2/30/2024", "4/31/2024", "31/12/2024", "1/1/24"),
        *(
            " 1/2/2025 ",
            " 2024-03-01 ",
            "2024-3-1",
            "2024-03-01T00",
            "1/1/0000",
            "10/10/1582",
        ),
        *("2024-03-10", "12/31/9999", "3/1/2024\n"),
    ],
    "sale_time": [
        *(
            "0:00",
            "2:30",
            "23:59:59",
            "24:00",
            "9:60",
            "9:5",
            "12:00 AM",
            "12:30 pm",
            " 1:05 Pm ",
        ),
        *("0:30 AM", "13:00 PM", "1:05PM", "1:05:07 PM", " 6:00:01 ", "23:55:01"),
    ],
    "branch": [
        "north",
        " North",
        "North" + " " * 20,
        "😀" * 10,
        "😀" * 11,
        "Ａ",
        " ",
        "NA ",
    ],
    "city": ["Créon", "Créon", 'Up, "Over"', "O'Hara\\", "x" * 51],
    "customer_type": ["CLUB", "Trade"],
    "product_line": ["Coffee, ground"],
}

_EDGE_CASE_SALES = [
    sale(f"100-10-{1000 + i}", **overrides)
    for i, overrides in enumerate(
        {field: value}
        for field, variants in _FIELD_VARIANTS.items()
        for value in variants
    )
]

_DUPLICATE_SALES = [
    sale("200-10-1000", rating="bad"),
    sale("200-10-1000", rating="bad"),
    sale("200-10-1000", rating="worse"),
    sale("200-10-1000"),
    sale("200-10-1000", unit_price="2e1", total="105.000000000000000000"),
    sale("200-10-1000", sale_date="03/31/2024"),
    sale("200-10-1000", total="99", branch="Lost"),
    sale("200-10-1001", total="0"),
    sale("200-10-1001", total="-0.0"),
    sale("200-10-1002", unit_price="1e9"),
    sale("200-10-1002", unit_price="1000000000"),
    sale("200-10-1003", city=None, rating="bad"),
    sale("200-10-1003", city=None, rating="bad"),
    sale("200-10-1004", unit_price=None, quantity="1;2"),
    *map(sale, ["stored-1", "stored-2 ", "stored-5", "only-fact", "000-09-0999"]),
    sale("stored-2", total="1.5"),
]

FEED_ROWS = [
    *make_file_rows(
        "A.csv", [sale("first"), sale("first"), sale("gap", gender="null")], NIGHT_2
    ),
    *make_file_rows("B.csv", [sale("gap", gender="")], NIGHT_1),
    *make_file_rows("a.csv", _EDGE_CASE_SALES, NIGHT_1),
    *make_file_rows(
        "b.csv", [*_DUPLICATE_SALES, sale("first", payment="Card")], NIGHT_1
    ),
    *make_file_rows("é.csv", _DUPLICATE_SALES, NIGHT_2),
]

_SINGLE_LINE_SALES = [
    row for row in _EDGE_CASE_SALES if not any("\n" in str(v) for v in row.values())
]
_HEADER, _RECORD = to_csv_text([sale("shaped")]).splitlines()
_MALFORMED_LINES = ["shaped,North", f"{_RECORD},more", f"{_RECORD},", '""', "," * 16]

_RESPONSE_BODIES = [
    ("oddities.csv", to_csv_text(_SINGLE_LINE_SALES)),
    (
        "repeats (1) +%20[x].csv",
        to_csv_text(_DUPLICATE_SALES, quoting=csv.QUOTE_ALL, lineterminator="\r\n"),
    ),
    ("real mark.csv", "\ufeff" + to_csv_text([sale("real")], quoting=csv.QUOTE_ALL)),
    ("garbled mark.csv", "ï»¿" + to_csv_text([sale("garbled")], quoting=csv.QUOTE_ALL)),
    (
        "mark then blank.csv",
        "ï»¿ \r\n\n" + to_csv_text([sale("after blank")]).replace("\n", "\n \n"),
    ),
    ("only a mark.csv", "\ufeff"),
    ("only blanks.csv", "  \n\r\n \n"),
    (
        "reordered.csv",
        to_csv_text([sale("reordered", city=" a,b ")], FIELDS[::-1]).rstrip("\n"),
    ),
    (
        "extra.csv",
        to_csv_text(
            [sale(f"x{n}", Lane=n) for n in (4, "NA")], ("Lane", *FIELDS, "city")
        ),
    ),
    ("unnamed.csv", f"{_HEADER},\n{_RECORD},1\n"),
    ("absent.csv", to_csv_text([sale("absent")], FIELDS[:-2])),
    ("shapes.csv", "\n".join([_HEADER, *_MALFORMED_LINES, _RECORD])),
    (
        "stray quote.csv",
        to_csv_text([sale("stray")]).replace("Tea", 'Screens 24" up') + _HEADER,
    ),
    ("header only.csv", _HEADER),
    ("empty.csv", None),
    ("_hidden.csv", "\ufeff" + to_csv_text([sale("hidden"), sale("real", total="1")])),
    (".csv", to_csv_text([sale("dotted")], lineterminator="\r\n")),
    ("_day=1.csv", to_csv_text([sale("like a partition"), sale("twice?")])),
    ("12:30.csv", to_csv_text([sale("colon")])),
    ("crème.csv.csv", to_csv_text([sale("accent")])),
    *(
        (name, to_csv_text([sale(name)]))
        for name in ("x.CSV", "x.csv.gz", "held/x.csv", "k=v/x.csv")
    ),
    ("again.csv", to_csv_text([sale("replaced")])),
    ("again.csv", to_csv_text([sale("night one")])),
]

_HTTP_RESPONSES = [
    *((name, NIGHT_1, 200, body) for name, body in _RESPONSE_BODIES),
    (
        "again.csv",
        NIGHT_2,
        399,
        to_csv_text([sale("night two"), sale("night one", total="2")]),
    ),
    ("again.csv", NIGHT_2, 400, "refused"),
    ("silent.csv", NIGHT_2, None, None),
]


def _make_stored_sale(number, is_transferred, **overrides):
    foreign_keys = {
        "branch_id": 1,
        "city_id": 1,
        "customer_id": 4,
        "product_line_id": 1,
        "payment_id": 1,
    }
    datetime_fields = {"sale_date": date(2024, 3, 31), "sale_time": "09:05:00"}
    base_fields = {
        "sale_id": 3 * number,
        "invoice_id": f"stored-{number}",
        "is_transferred": is_transferred,
    }
    return base_fields | foreign_keys | datetime_fields | make_measures() | overrides


def _make_fact(number, **overrides):
    foreign_keys = {
        "branch_id": 11,
        "city_id": 12,
        "customer_id": 13,
        "product_line_id": 14,
    }
    foreign_keys |= {"payment_id": 15, "date_id": 16, "time_id": 17}
    return (
        {"sale_id": 5 * number, "invoice_id": f"stored-{number}"}
        | foreign_keys
        | make_measures()
        | overrides
    )


def _make_load_run(
    load_id,
    dag_id,
    offset_minutes,
    duration_seconds,
    status,
    row_count=None,
    error=None,
):
    start = datetime(2024, 3, 10, 1, 30) + timedelta(minutes=offset_minutes)
    end = (
        None
        if duration_seconds is None
        else start + timedelta(seconds=duration_seconds)
    )
    return load_id, dag_id, "load", start, end, status, row_count, error


def _event(event_id, load_id, offset_minutes, status, message=None):
    return (
        event_id,
        load_id,
        NIGHT_1 + timedelta(minutes=offset_minutes),
        status,
        message,
    )


def _rows_to_dicts(column_names, rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


TABLES = {
    "feed_rows": FEED_ROWS,
    "feed_files": _rows_to_dicts(
        "delivery_id file_name fetched_at http_status body",
        [(2 * i, *response) for i, response in enumerate(_HTTP_RESPONSES)],
    ),
    "nds_branch": _rows_to_dicts(
        "branch_id branch_name", enumerate(["North", "North ", "", "NA"], 1)
    ),
    "nds_city": _rows_to_dicts(
        "city_id city_name", [(1, "Ashby"), (2, ' a,"b"\\ '), (3, "two\r\nlines")]
    ),
    "nds_customer": _rows_to_dicts(
        "customer_id customer_type gender",
        [
            (2, "Club", "Woman"),
            (4, "Club", "Woman"),
            (5, "club", "Woman"),
            (6, "Club", "Man"),
        ],
    ),
    "nds_product_line": _rows_to_dicts(
        "product_line_id product_line_name", [(1, "Tea"), (2, "😀"), (3, "Ａ")]
    ),
    "nds_payment": _rows_to_dicts(
        "payment_id payment_type", [(1, "Cash"), (2, "#Card")]
    ),
    "nds_sales": [
        _make_stored_sale(1, True),
        _make_stored_sale(2, False),
        _make_stored_sale(3, None),
        _make_stored_sale(4, True, sale_date=date(2023, 12, 31)),
        _make_stored_sale(5, False, branch_id=None, payment_id=0),
        _make_stored_sale(6, None, customer_id=None),
        _make_stored_sale(
            7,
            False,
            branch_id=2,
            city_id=2,
            customer_id=5,
            product_line_id=2,
            payment_id=2,
        ),
        _make_stored_sale(
            8, False, branch_id=3, city_id=3, product_line_id=3, invoice_id="stored-7 "
        ),
        _make_stored_sale(
            9, False, branch_id=4, sale_date=date(2024, 3, 10), sale_time="02:30:07"
        ),
        _make_stored_sale(10, True, **make_measures(unit_price="0", total="0")),
        _make_stored_sale(
            11,
            False,
            **make_measures(unit_price="-0.10", quantity="1", tax_5_percent="-0.01"),
        ),
        _make_stored_sale(
            12, True, **make_measures(unit_price="99999999.99", quantity="2147483647")
        ),
        _make_stored_sale(
            13, False, invoice_id="", sale_date=date(1900, 1, 1), sale_time="00:00:00"
        ),
        # Orphaned foreign keys just above the existing ids, where new surrogate keys could collide.
        *(
            _make_stored_sale(20 + n, False, branch_id=n, city_id=n, customer_id=n)
            for n in range(7, 40)
        ),
    ],
    "dim_members": _rows_to_dicts(
        "member_id dim_name member_value gender",
        [
            (11, "branch", "North", None),
            (12, "city", "Ashby", None),
            (13, "customer", "Club", "Woman"),
            (14, "product_line", "Tea", None),
            (15, "payment", "Cash", None),
            (16, "date", "2024-03-31", None),
            (17, "time", "09:05:00", None),
            (1, "branch", "Ashby", None),
            *((2 + day, "date", f"2024-04-0{day}", None) for day in (1, 6, 7)),
            *(
                (4 + i, "product_line", name, None)
                for i, name in enumerate(["tea", "Tea ", "Ａ"])
            ),
        ],
    ),
    "fact_sales": [
        _make_fact(1),
        _make_fact(2, branch_id=1, **make_measures(total="-105")),
        _make_fact(3, date_id=None),
        _make_fact(6, customer_id=12),
        _make_fact(14, invoice_id="only-fact", date_id=3),
        _make_fact(15, invoice_id="only-fact ", date_id=8, time_id=None),
        *(_make_fact(16 + i, date_id=9, product_line_id=4 + i) for i in range(3)),
        *(
            _make_fact(50 + key, branch_id=key, city_id=key, date_id=key)
            for key in range(18, 50)
        ),
    ],
    "load_history": _rows_to_dicts(
        "load_id dag_id task_id start_time end_time status row_count error_message",
        [
            _make_load_run(1, "ingest.a.b", 0, 3600, "failed", 5, "two\nlines"),
            _make_load_run(3, "ingest.a.b", 0, None, "in_progress"),
            _make_load_run(2, "ingest.a.b", 90, 3600.000001, "success", 0),
            _make_load_run(4, "ingest.a.b", 2000, 1.5, "Success", 7, ""),
            _make_load_run(5, "plain", 0, -2.25, "failed"),
            _make_load_run(6, "plain", 1, None, "success"),
            _make_load_run(7, ".dot", 0, None, "in_progress"),
        ],
    ),
    "load_status": _rows_to_dicts(
        "load_status_id load_id status_time status message",
        [
            _event(9, 1, 0, "processing"),
            _event(2, 1, 5, "completed"),
            _event(3, 1, 5, "failed", "two\nlines"),
            _event(4, 2, 5, "failed", "early"),
            _event(5, 2, 5, "completed"),
            _event(6, 3, 1, "fetching"),
            _event(7, 3, 1, "fetching"),
            _event(8, None, 1, "processing"),
            _event(10, 8, 1, "Completed"),
            _event(11, 5, 1, "failed"),
            _event(12, 5, 2, "processing"),
        ],
    ),
}
