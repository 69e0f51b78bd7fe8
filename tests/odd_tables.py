"""Generate small input tables covering edge cases. All names, contact details and malformed records are synthetic.

Every column has nulls, each key is skewed so that one value covers about a third of the rows, amounts often tie,
and strings contain characters that commonly break CSV parsing.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

from tests.support import write_inputs
from tillbook import schemas

EDGE_CASE_STRINGS = [
    "",
    " ",
    "  padded  ",
    "NA",
    "null",
    "a,b",
    '"',
    '""',
    'say "hi"',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends\n",
    "\ttab",
    "#hash",
    "Zoë 🌿",
    "～ wide",
    "long " * 3000,
]
BAD_DATES = [
    "2023-02-30",
    "2024-6-3",
    " 2023-05-17",
    "2023-05-17\n",
    "2023-05-17T10",
    "0000-01-01",
    "n/a",
    "",
]
BAD_TIMES = ["24:00:00", "9:05", "12:61:07", "12:00:60", "12:00:00 ", ""]

# Covers dates whose ISO week belongs to an adjacent year, a leap day, and US daylight saving transitions.
EDGE_CASE_DATES = [
    "2022-01-01",
    "2024-12-30",
    "2024-02-29",
    "2024-03-10",
    "2023-11-05",
    "2025-01-03",
    "2019-07-04",
]
TIMES = [
    "01:30:00",
    "02:00:00",
    "02:30:00",
    "03:00:01",
    "12:00:00",
    "12:29:59",
    "23:59:59",
    "00:00:00",
]


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, prefix: str, cardinality: int) -> str:
        """Return a skewed random key: the first key a third of the time, and occasionally an unknown or malformed one."""
        sample = self.random.random()
        if sample < 0.33:
            return f"{prefix}0"
        if sample < 0.37:
            return self.pick(
                [f"{prefix.upper()}1", f"{prefix}1 ", f"{prefix}-unlisted", ""]
            )
        return f"{prefix}{self.random.randrange(cardinality)}"

    def text(self, *typical_values: str) -> str:
        return self.pick(
            EDGE_CASE_STRINGS if self.random.random() < 0.3 else typical_values
        )

    def day(self) -> str:
        sample = self.random.random()
        if sample < 0.05:
            return self.pick(BAD_DATES)
        if sample < 0.5:
            return self.pick(EDGE_CASE_DATES)
        return str(date(2022, 1, 1) + timedelta(days=self.random.randrange(1096)))

    def holes(self, row: dict, *required_cols: str) -> dict:
        return {
            name: (
                value if name in required_cols or self.random.random() > 0.04 else None
            )
            for name, value in row.items()
        }

    def customer(self, customer_id: str) -> dict:
        number = self.random.randrange(150)
        emails = [
            f"u{number}@mail.test",
            f" U{number}@Mail.test",
            f"É{number % 9}",
            f"é{number % 9}",
            " ",
        ]
        phones = [
            f"555-{number // 2}",
            f"(555) {number // 2}",
            "555-0000",
            "unknown",
            f"7{number}",
            "٣",
        ]
        row = {
            "customer_id": customer_id,
            "customer_name": self.text("Ann", "Bo"),
            "email": self.pick(emails),
            "phone": self.pick(phones),
            "address": self.text("1 High St"),
            "city": self.text("Ayr", "Ely"),
            "state": self.pick(["NA", "YL"]),
            "zip_code": "00501",
            "registration_date": self.day(),
            "customer_segment": self.pick(
                ["Gold", "gold", "Silver", "Regular", "Regular", ""]
            ),
        }
        return self.holes(row, "customer_id")

    def product(self, product_id: str) -> dict:
        row = {
            "product_id": product_id,
            "product_name": self.text("Kettle", "🌿" * 45),
            "category": self.pick(["Toys", "toys", "Books ", "", "🌿", "～"]),
            "subcategory": self.pick(["Type 1", "Type, 2"]),
            "brand": self.text("Acme", "Bolt"),
            "unit_price": self.pick(["19.90", "0.05", "499.99"]),
            "cost_price": self.pick(["11.94", "0.00", "600.00"]),
            "stock_quantity": self.pick([-3, 0, 1, 50, 999]),
            "supplier": self.text("Vendor"),
        }
        return self.holes(row, "product_id")

    def store(self, store_id: str) -> dict:
        row = {
            "store_id": store_id,
            "store_name": self.text("Mall"),
            "region": self.pick(["North", "South", "", None]),
            "city": self.pick(["Ayr", "Ely", None]),
            "state": self.pick(["NA", "YL"]),
            "store_size_sqft": self.pick([0, 5000, 7001]),
            "opening_date": self.pick(
                ["2015-01-01", "2022-01-01", "2022-01-02", "2015-1-1"]
            ),
            "manager": self.text("Cy"),
        }
        return self.holes(row, "store_id")

    def sale(self) -> dict:
        def round_to_cents(amount: Decimal) -> Decimal:
            return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

        price = Decimal(self.pick(["19.90", "0.05", "10.00", "0.00"]))
        quantity = self.pick([1, 1, 2, 3, 0, -1, 200])
        discount_pct = self.pick([0, 0, 5, 15, 100])
        gross = price * quantity
        net = gross - round_to_cents(gross * discount_pct / 100)
        tax = round_to_cents(net * Decimal("0.08"))
        row = {
            "transaction_id": self.key("t", 5000),
            "transaction_date": self.day(),
            "transaction_time": self.pick(
                BAD_TIMES if self.random.random() < 0.05 else TIMES
            ),
            "customer_id": self.key("c", 80),
            "product_id": self.key("p", 25),
            "store_id": self.key("s", 7),
            "quantity": quantity,
            "unit_price": price,
            "gross_amount": gross,
            "discount_percentage": discount_pct,
            "discount_amount": gross - net,
            "net_amount": net,
            "tax_amount": tax,
            "total_amount": net + tax + (self.random.random() < 0.02),
            "payment_method": (
                self.pick(EDGE_CASE_STRINGS[:-1])
                if self.random.random() < 0.1
                else "Cash"
            ),
        }
        return self.holes(row)

    def delivery(self, ingest_seq: int) -> dict:
        received_at = datetime(2024, 3, 10, 2, 30) + timedelta(
            days=self.pick([0, 1, 265, 266, 300])
        )
        return {"ingest_seq": ingest_seq, **self.sale(), "received_at": received_at}

    def update(self, update_id: int) -> dict:
        return {
            **self.holes(self.customer(self.key("c", 120))),
            "update_id": update_id,
            "changed_at": datetime(2022, 1, 1, 12)
            + timedelta(days=17 * self.random.randrange(60)),
            "is_deleted": self.random.random() < 0.2,
        }

    def price(self, price_id: int) -> dict:
        row = {
            "price_id": price_id,
            "product_id": self.key("p", 25),
            "valid_from": date.fromisoformat(self.pick(EDGE_CASE_DATES[:-1])),
            "unit_price": "20.00",
            "cost_price": self.pick(["5.00", "7.25", None]),
        }
        return self.holes(row, "price_id")

    def csv_record(self, row: dict) -> str | None:
        fields = ["" if value is None else str(value) for value in row.values()]
        if self.random.random() < 0.3:
            cast_edge_cases = [
                "1e3",
                "+1",
                " 1",
                "1.",
                ".5",
                "1.005",
                "٣",
                "9" * 20,
                "-0",
                "007",
                "2024-02-30",
            ]
            fields[self.random.randrange(len(fields))] = self.pick(cast_edge_cases)
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        text = buffer.getvalue().removesuffix("\r\n")
        malformed = [
            None,
            "",
            " ",
            text[: len(text) // 2],
            text + ",",
            'x"' + text,
            text + '"',
            text + "\n",
        ]
        return self.pick(malformed) if self.random.random() < 0.25 else text

    def csv_records(self) -> list[dict]:
        feeds = {
            "transactions": (schemas.TRANSACTIONS, self.sale),
            "customers": (schemas.CUSTOMERS, lambda: self.customer("c1")),
            "products": (schemas.PRODUCTS, lambda: self.product("p1")),
            "stores": (schemas.STORES, lambda: self.store("s1")),
        }
        records = []
        for feed, (schema, make_row) in feeds.items():
            header = ",".join(schema.names)
            file_specs = {
                "big": ([header], 150),
                "twice": ([header, "x", header], 5),
                "bare": ([header], 0),
            }
            file_specs |= {
                "wrong": ([header + " "], 5),
                "headless": ([], 5),
                "null": ([None], 2),
            }
            for file_name, (headers, num_rows) in file_specs.items():
                lines = [(1, text) for text in headers] + [
                    (2 + n, self.csv_record(make_row())) for n in range(num_rows)
                ]
                records += [
                    {
                        "feed": feed,
                        "file_name": file_name,
                        "line_no": n,
                        "record_text": t,
                    }
                    for n, t in lines
                ]
        return [
            {"record_id": record_id, **record}
            for record_id, record in enumerate(records)
        ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    generator = _RecordGenerator(seed)
    transactions = [generator.delivery(3 * i) for i in range(2500)]
    transactions += [
        {**row, "ingest_seq": row["ingest_seq"] + 3001} for row in transactions[:200]
    ]
    generator.random.shuffle(transactions)
    updates = [generator.update(i) for i in range(300)]
    lines = [
        {
            "line_id": i,
            **{
                name: generator.sale()[name]
                for name in schemas.UNPRICED_LINES.names[1:]
            },
        }
        for i in range(300)
    ]
    return write_inputs(
        data_dir,
        raw_transactions=transactions,
        raw_customers=[
            generator.customer(key) for key in ["", *(f"c{i}" for i in range(100))]
        ],
        raw_products=[generator.product(f"p{i}") for i in range(30)],
        raw_stores=[generator.store(f"s{i}") for i in range(9)],
        csv_records=generator.csv_records(),
        unpriced_lines=lines,
        customer_updates=updates + updates[:20],
        product_prices=[generator.price(i) for i in range(80)],
    )
