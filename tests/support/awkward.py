"""Small random tables sampled from a few edge-case values, so that ties, duplicates, cycles and nulls are common.

All data is synthetic, including the deliberately corrupted workbooks, XML and cells.
"""

import random
from datetime import date, datetime, timedelta

from fxledger.schemas import SCHEMAS
from tests.support.feed import build_response, record
from tests.support.rows import write_table
from tests.support.workbooks import HEADER, RawCell, number, build_workbook

SALES_SCHEMAS = {
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_nationkey INT",
    "supplier": "s_suppkey BIGINT, s_nationkey INT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT",
    "lineitem": "l_orderkey BIGINT, l_suppkey BIGINT",
    "events": "event_id BIGINT, user_id BIGINT",
}

VALID_DATE_IDS = [
    20181231,
    20190101,
    20200229,
    20200331,
    20200401,
    20211231,
    20220101,
    20221231,
    20230101,
]
VALID_DATES = [date.fromisoformat(str(date_id)) for date_id in VALID_DATE_IDS]
DATE_IDS = [*VALID_DATE_IDS, 20200230, 20211301, -7, 10**15]
AMOUNTS = [
    None,
    "0",
    "-0.004",
    "0.005",
    "0.0149",
    "100",
    "100.0049",
    "-12.5",
    "999999999999.9999",
]
RATES = ["60.4996", "66.1001", "72.0005", "0.0001", "0", "-1.5"]
LEDGER_IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 2**53 + 1]
BATCH_IDS = [-1, 0, 3, 4, 7, 10**12]
CURRENCIES = ["USD", "USD", "USD", "usd", "USD ", "EUR", ""]
REGIMES = ["flat", "stepped", "stepped", "FLAT", "flat ", "other"]
TEXTS = [
    None,
    "",
    " ",
    "load",
    "Load",
    "a/b",
    "ошибка 12 в строке ٣٤",
    "row 7\n",
    "row 815\n",
]
INVALID_CALLS = [(-1, "USD"), (7, "USD"), (7, "usd")]

VALID_DATE_CELLS = [
    None,
    "",
    "  ",
    " 2020-02-29 ",
    "2020-03-31 23:59:59",
    "2022-12-31",
    "1970-01-01",
    "9999-12-31",
]
INVALID_DATE_CELLS = [
    "2021-02-29",
    "2020-1-1",
    "01.02.2020",
    "2020-01-01T10:00:00",
    "2020-01-01 24:00:00",
    "2020-01-01\n",
]
VALID_AMOUNT_CELLS = [
    None,
    "",
    "007",
    "-0.00005",
    "12.34565 ",
    "-0",
    "999999999999.99994",
]
INVALID_AMOUNT_CELLS = [
    "1,5",
    "+1",
    ".5",
    "5.",
    "1e3",
    "١٢",
    "NaN",
    "\t1",
    "999999999999999.99995",
    "9" * 50,
]


def write_empty_tables(folder):
    for name, schema in {**SCHEMAS, **SALES_SCHEMAS}.items():
        write_table(folder, name, [], schema)


def write_edge_case_tables(folder, seed):
    generator = _RowGenerator(seed)
    for name, schema in {**SCHEMAS, **SALES_SCHEMAS}.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        write_table(folder, name, rows, schema)


class _RowGenerator(random.Random):
    """Random row generator with one method per table, named after that table."""

    def ids(self, count):
        """Return distinct IDs drawn from negative, small and very large values."""
        return [
            value if value < count else value * 10**13
            for value in self.sample(range(-9, count * 2), count)
        ]

    def maybe(self, values, null_rate=0.3):
        return None if self.random() < null_rate else self.choice(values)

    def moment(self, null_rate=0.1):
        day = self.maybe(VALID_DATES, null_rate)
        return day and f"{day} {self.choice(['00:00:00', '23:59:59.999999'])}"

    def lot_values(self, sold_on):
        if self.random() < 0.5:
            return self.choice(["100", "100.0049", "0.005"]), None, None, None
        return self.choice(AMOUNTS), sold_on, self.choice(AMOUNTS), self.maybe(RATES)

    def income_book(self):
        return [
            (
                row_id,
                ledger_id,
                self.choice(BATCH_IDS[2:5]),
                self.moment(),
                *self.lot_values(self.moment(0.3)),
            )
            for row_id, ledger_id in zip(
                self.ids(400),
                self.choices(LEDGER_IDS, [2**n % 97 for n in range(12)], k=400),
            )
        ] + [
            (-100, 9, 7, None, "1"),
            (-101, 77, 3, "2020-04-01", "1"),
            (-102, 77, 4, "2023-01-01", "1"),
        ]

    def income_history(self):
        rows = [
            (
                self.choice(LEDGER_IDS[:9]),
                self.choice(DATE_IDS),
                self.choice([0, 1, 1, 1, 2, 3]),
                self.choice(BATCH_IDS),
                self.maybe(BATCH_IDS, 0.6),
                *self.lot_values(self.maybe(DATE_IDS)),
                self.moment(0),
                self.moment(0.5),
            )
            for _ in range(400)
        ]
        source_rows = [row for row in rows if row[0] == 1]
        rows += [
            (ledger_id, *row[1:]) for ledger_id in (20, 21) for row in source_rows
        ] + [(22, *row[1:]) for row in source_rows[4:]]
        rows += [
            (ledger_id, 20200401, ledger_id, *rows[0][3:])
            for ledger_id in LEDGER_IDS[9:11]
        ]
        return [
            (version_id, *row) for version_id, row in zip(self.ids(len(rows)), rows)
        ]

    def book_cells(self, dates, amounts):
        return [
            self.choice(cells) for cells in (dates, amounts, dates, amounts, amounts)
        ]

    def sheet_rows(self):
        rows = []
        for sheet_id in self.ids(12):
            include_invalid = self.random() < 0.5
            cells = (
                VALID_DATE_CELLS + INVALID_DATE_CELLS * include_invalid,
                VALID_AMOUNT_CELLS + INVALID_AMOUNT_CELLS * include_invalid,
            )
            for row_no in range(2, self.randint(3, 12)):
                row = (
                    sheet_id,
                    row_no,
                    self.choice(LEDGER_IDS),
                    *self.book_cells(*cells),
                    self.choice(TEXTS),
                )
                rows += [row] * self.choice([1, 1, 3])
        return rows

    def content(self):
        dates = [
            *VALID_DATE_CELLS,
            43921,
            43922.99999999,
            number("4.3890500005787037E4"),
            0,
            -1.5,
        ]
        amounts = [
            *VALID_AMOUNT_CELLS,
            number("1185.0699999999999"),
            number("5E-5"),
            RawCell("><f>1+1</f><v>2</v>"),
        ]
        if self.random() < 0.3:
            dates += [*INVALID_DATE_CELLS, number("1E+30"), 2958466]
            amounts += [
                *INVALID_AMOUNT_CELLS,
                number("1E+15"),
                RawCell(' t="e"><v>#N/A</v>'),
                RawCell(' t="b"><v>1</v>'),
            ]
        rows = [
            self.maybe([self.book_cells(dates, amounts)], 0.1)
            for _ in range(self.randint(0, 12))
        ]
        workbook = build_workbook(rows, shared=self.random() < 0.5)
        malformed = [
            None,
            b"",
            workbook[:-30],
            build_workbook(rows, sheet="sheet1"),
            build_workbook(rows, header=HEADER[1:]),
        ]
        return self.choice(malformed) if self.random() < 0.3 else workbook

    def workbook_files(self):
        return [
            (key, self.choice(LEDGER_IDS), "book.xlsx", self.moment(0), self.content())
            for key in self.ids(40)
        ]

    def window(self):
        start = date(2020, 2, 20) + timedelta(self.choice([0, 55, 110]))
        return start, start + timedelta(self.choice([0, 54, 54]))

    def rate_requests(self):
        def sample_date_range():
            return self.choice(
                [(self.moment(), self.moment()), (self.window()[0], self.window()[1])]
            )

        return [
            (request_id, self.choice(CURRENCIES), *sample_date_range(), self.moment(0))
            for request_id in self.ids(80)
        ]

    def body(self):
        days = [
            self.choice(VALID_DATES) + timedelta(self.randint(-40, 40))
            for _ in range(self.randint(0, 4))
        ]
        records = [
            record(
                f"{day:%d.%m.%Y}",
                self.choice([f"{day:%d},00005", f" {day:%d}.0001", ""]),
            )
            for day in days
        ]
        response = build_response(
            *records,
            *self.sample(
                ["<Record/>", "<Note>x</Note>", record("", "1", "")], self.randint(0, 2)
            ),
        )
        invalid_records = [
            record("30.02.2020", "1"),
            record("01.01.2020", "1,2,3"),
            record("01.01.2020", "1", "1.0"),
        ]
        malformed = [
            None,
            "",
            response[:-3],
            response + response,
            response + "x",
            build_response(*records, self.choice(invalid_records)),
        ]
        return self.choice(malformed) if self.random() < 0.25 else response

    def rate_payloads(self):
        return [
            (key, self.choice(CURRENCIES), *self.window(), self.moment(0), self.body())
            for key in self.ids(120)
        ]

    def rate_quotes(self):
        def make_quote():
            day = self.choice(VALID_DATES) + timedelta(self.randint(-2, 2))
            rate = (
                self.maybe(RATES)
                if self.random() < 0.2
                else RATES[day.day % len(RATES)]
            )
            return (
                self.choice(CURRENCIES),
                self.maybe([day], 0.1),
                self.maybe([1, 100]),
                rate,
                self.moment(0),
            )

        return [make_quote() for _ in range(150)]

    def daily_rates(self):
        months = {
            (year, month)
            for year in range(2018, 2024)
            for month in range(1, 13)
            if self.random() < 0.8
        }
        days = [
            day
            for day in (VALID_DATES[0] + timedelta(n) for n in range(1470))
            if (day.year, day.month) in months
        ]
        date_ids = {int(f"{day:%Y%m%d}") for day in days if self.random() < 0.99} | {
            20200230,
            10**15,
            20181231,
        }
        return [
            (date_id, self.maybe(BATCH_IDS), self.choice(RATES), self.moment())
            for date_id in sorted(date_ids)
        ]

    def load_batches(self):
        return [
            (batch_id, self.choice(DATE_IDS), self.moment(0))
            for batch_id in self.sample([*BATCH_IDS, 2, 5, 6], 6)
        ]

    def ledgers(self):
        return [
            (ledger_id, self.maybe(LEDGER_IDS), self.choice(TEXTS))
            for ledger_id in [*self.sample(LEDGER_IDS, 10), 20, 21]
        ]

    def move_requests(self):
        id_lists = [
            None,
            "",
            " , ,",
            " 3 ,x, 3,-3,\t4",
            "000000000000000005,0000000000000000006,9 9,٣",
        ]
        ledger_ids = [*LEDGER_IDS, 20, 21, 99]
        operations = [None, 0, 7, 0, 1, 1, *[2] * 10, *[3] * 6]
        return [
            (
                request_id,
                operation,
                self.maybe(ledger_ids, 0.1),
                self.maybe(ledger_ids, 0.1),
                self.choice(id_lists),
            )
            for request_id, operation in zip(self.ids(len(operations)), operations)
        ]

    def run_log(self):
        log_ids = self.ids(150)
        timestamps = [
            datetime(2020, 1, 31, 23, 59, 57) + timedelta(seconds=n, microseconds=n % 2)
            for n in range(8)
        ]
        params = [None, "", ";; ;", "@a=1; @b = x=y ;flag;=;@c=", "\t@д=NULL;@д=NULL"]
        return [
            (
                log_id,
                self.maybe([*log_ids, 10**6]),
                self.maybe([*log_ids, *[log_id, 10**6] * 4]),
                self.maybe(LEDGER_IDS[:6], 0.4),
                self.choice(timestamps),
                self.maybe(timestamps, 0.1),
                self.maybe([-5, 0, 1, 1, 20, 10**12]),
                self.maybe([-1, 0, 7]),
                self.choice(TEXTS),
                self.choice(params),
                None,
                self.maybe(TEXTS),
            )
            for log_id in log_ids
        ]

    def feed_answers(self):
        """Return a response for every window of a range starting on the first of a month, plus invalid responses.

        Most windows have no response on the first attempt.
        """
        month_starts = [
            date(year, month, 1) for year in range(2018, 2024) for month in range(1, 13)
        ] + [date(2024, 1, 1)]
        starts = {
            month_start + timedelta(days)
            for month_start in month_starts
            for days in range(0, (month_starts[-1] - month_start).days + 1, 55)
        }
        rows = []
        for start in sorted(starts):
            body = build_response(
                f"<Page>{record(f'{start:%d.%m.%Y}', RATES[start.day % 3])}</Page>"
            )
            ends = {
                start + timedelta(54),
                *[
                    month_start
                    for month_start in month_starts
                    if 0 <= (month_start - start).days < 54
                ],
            }
            rows += [(7, "USD", start, end, body) for end in sorted(ends)]
        invalid_rows = [
            (attempt, currency, *row[2:4], self.body())
            for row in rows[::50]
            for attempt, currency in INVALID_CALLS
        ]
        return [(answer_id, *row) for answer_id, row in enumerate(invalid_rows + rows)]

    def tax_regimes(self):
        return [
            (
                key,
                self.choice(LEDGER_IDS),
                self.randint(2020, 2023),
                self.maybe(REGIMES, 0.1),
            )
            for key in self.ids(40)
        ]

    def tax_brackets(self):
        amounts = ["-5", "0", "0.0001", "100", "20000"]
        rates = ["0", "0.0001", "0.1135", "1.5"]
        return [
            (
                key,
                self.choice(REGIMES[:3]),
                self.randint(2021, 2022),
                self.choice(amounts),
                self.choice(rates),
            )
            for key in self.ids(20)
        ]

    def tax_entries(self):
        entry_types = ["expense", "expense", "payment", "payment ", "EXPENSE", "fine"]
        rows = [
            (
                key,
                self.choice(LEDGER_IDS),
                self.maybe([2021, 2022]),
                self.maybe(entry_types, 0.1),
                self.choice(AMOUNTS[:-1]),
            )
            for key in self.ids(100)
        ]
        return rows + rows[::3]

    def children(self, count, max_parent_key):
        return [
            (key, self.maybe(range(max_parent_key + 1), 0.1)) for key in range(count)
        ]

    def region(self):
        return [(0, "ASIA"), (1, "asia"), (2, None)]

    def nation(self):
        return [*self.children(5, 3), (5, 0), (19, 1), (24, 1)]

    def customer(self):
        return [
            (key, 19 if nation_key == 1 else nation_key)
            for key, nation_key in self.children(20, 6)
        ]

    def supplier(self):
        return [
            (key, 19 if key < 2 else nation_key)
            for key, nation_key in self.children(10, 6)
        ]

    def orders(self):
        return self.children(40, 20)

    def lineitem(self):
        return [(self.randint(0, 41), self.maybe(range(11), 0.1)) for _ in range(300)]

    def events(self):
        return self.children(30, 20) * 2 + self.children(30, 20)
