"""Build small input tables and CSV files for tests. All IDs, names and comments are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS

START_TIME = datetime(2023, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(days: float | None) -> datetime | None:
    """Return ``START_TIME`` offset by the given number of days."""
    return None if days is None else START_TIME + timedelta(days=days)


def to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def order(
    order_id, customer_id=None, status="delivered", bought=0, arrived=5, due=10
) -> tuple:
    """Build a raw order row. Times are given as day offsets from ``START_TIME``."""
    return (order_id, customer_id, status, at(bought), None, None, at(arrived), at(due))


def make_customer(customer_id, customer_unique_id, state="AA", city="town") -> tuple:
    return (customer_id, customer_unique_id, "01000", city, state)


def item(order_id, position=1, product="p", seller="s", price=10, freight=1) -> tuple:
    return (
        order_id,
        position,
        product,
        seller,
        at(2),
        to_decimal(price),
        to_decimal(freight),
    )


def make_payment(order_id, value, position=1, payment_type="credit_card") -> tuple:
    return (order_id, position, payment_type, 1, to_decimal(value))


def update(update_id, changed, changed_order: tuple, received=None) -> tuple:
    """Build an update whose new state is ``changed_order``. ``received`` defaults to ``changed``."""
    return (
        update_id,
        at(changed),
        at(changed if received is None else received),
        *changed_order,
    )


class OrderUpdate(NamedTuple):
    """A change feed record, used to compute expected results."""

    update_id: int
    changed_at: datetime
    received_at: datetime
    order: tuple

    @classmethod
    def of(cls, row: tuple) -> OrderUpdate:
        return cls(*row[:3], row[3:])

    @property
    def status(self) -> str | None:
        return self.order[2]

    @property
    def is_delayed(self) -> bool | None:
        delivered_at, due_at = self.order[-2:]
        return delivered_at and due_at and delivered_at > due_at


def group_updates_by_order(updates: Iterable[tuple]) -> dict[str, list[OrderUpdate]]:
    """Return the deduplicated updates for each order, sorted with the latest last."""
    updates_by_order: dict[str, list[OrderUpdate]] = {}
    for change in sorted(
        set(map(OrderUpdate.of, updates)), key=lambda c: (c.changed_at, c.update_id)
    ):
        if change.order[0] is not None:
            updates_by_order.setdefault(change.order[0], []).append(change)
    return updates_by_order


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLE_SCHEMAS[name].items()
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet. Tables omitted from ``tables`` are written empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def render_csv(
    source: str, rows: Iterable[Sequence], line_terminator: str = "\n", **dialect
) -> str:
    """Render rows as CSV with the source's header, using the standard library writer."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, **dialect).writerows(
        [list(SOURCE_SCHEMAS[source]), *rows]
    )
    return buffer.getvalue()


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables from small value pools so nulls, duplicates and conflicts co-occur."""
    rng = random.Random(seed)

    def generate_ids(prefix: str, count: int) -> list[str]:
        # The last two IDs sort differently by code point than by UTF-16 code unit.
        return [*(f"{prefix}{i}" for i in range(count)), "", "\uff5e", "\U0001f600"]

    def generate_rows(count: int, *pools: Sequence) -> list[tuple]:
        rows = [
            tuple(rng.choice(pool) if rng.random() > 0.07 else None for pool in pools)
            for _ in range(count)
        ]
        rows += [(None,) * len(pools)] * 2 + rng.choices(rows, k=count // 4)
        rng.shuffle(rows)
        return rows

    order_ids = generate_ids("o", 150)
    customer_ids = generate_ids("c", 120)
    product_ids = generate_ids("p", 25)
    seller_ids = generate_ids("s", 8)
    # Includes times in New York's daylight saving time gap and overlap.
    edge_case_times = [
        "2023-03-12 02:30",
        "2023-11-05 01:30",
        "2024-02-29 23:59:59.999999",
        "2022-12-31",
    ]
    times = [
        *map(datetime.fromisoformat, edge_case_times),
        *(at(n * 4.75 - 300) for n in range(130)),
    ]
    statuses = ["delivered"] * 12 + [
        "approved",
        "shipped",
        "canceled",
        "Delivered",
        "delivered ",
    ]
    states = ["AA", "AA", "BB", "aa", "", "unknown"]
    cities = ["s\u00e3o", "sa\u0303o", " Sao "]
    zip_prefixes = ["01000", "1000", "22000", "123456", ""]
    amounts = [
        to_decimal(value)
        for value in (0, 0.01, 10, 10, 19.99, -5, 250, 499.99, 500, 7000)
    ]
    categories = ["toys", "Toys", "toys ", "tools", "unknown"]
    counts = [1, 1, 2, 3, 0, -1]
    comments = ["fine", 'a "b", c', "two\nlines", "back\\slash", " ", "\U0001f600"]
    scores = [*"1234551", "", "0", "5.0", " 5", "5\n", "\uff15", "2023-01-05 00:00:00"]
    time_strings = [str(time) for time in times] + [
        "2023-02-30 00:00:00",
        "2023-01-05",
        "n/a",
        "",
    ]
    order_pools = (order_ids, customer_ids, statuses, *[times] * 5)
    coordinates = [
        -23.5,
        -23.25,
        -10.0,
        -0.0,
        0.0,
        5.5,
        90.0,
        120.0,
        200.0,
        float("nan"),
    ]

    tables = {
        "raw_orders": generate_rows(220, *order_pools),
        "raw_customers": generate_rows(
            170, customer_ids, generate_ids("u", 70), zip_prefixes, cities, states
        ),
        "raw_order_items": generate_rows(
            450, order_ids, counts, product_ids, seller_ids, times, amounts, amounts
        ),
        "raw_order_payments": generate_rows(
            260, order_ids, counts, ["card", "CARD", ""], counts, amounts
        ),
        "raw_order_reviews": generate_rows(
            900,
            generate_ids("r", 60),
            order_ids,
            scores,
            comments,
            comments,
            time_strings,
            time_strings,
        ),
        "raw_products": generate_rows(35, product_ids, categories, *[counts] * 7),
        "raw_sellers": generate_rows(14, seller_ids, zip_prefixes, cities, states),
        "raw_geolocation": generate_rows(
            90, zip_prefixes, coordinates, coordinates, cities, states
        ),
        "raw_category_translation": generate_rows(5, categories, ["Play", "Work", ""]),
    }

    update_statuses = [
        "approved",
        "approved",
        "shipped",
        "delivered",
        "delivered",
        "canceled",
        "created",
    ]
    changed_orders = generate_rows(
        160,
        order_ids[-45:] + ["new1", "new2"],
        customer_ids,
        update_statuses,
        *[times] * 5,
    )
    updates = []
    for update_id, changed_order in enumerate(changed_orders):
        change_day = 64 + rng.randrange(96) / 8
        updates.append(
            update(
                update_id, change_day, changed_order, change_day + rng.choice([0, 1, 3])
            )
        )
    tables["order_updates"] = updates + rng.choices(updates, k=30)

    tables["inbox_lines"] = [
        (name, line_no, line)
        for name, text in _build_edge_case_files(tables).items()
        for line_no, line in enumerate(text.split("\n")[:-1], start=1)
    ]
    rng.shuffle(tables["inbox_lines"])
    return tables


def _build_edge_case_files(tables: dict[str, list[tuple]]) -> dict[str, str]:
    files = {"notes.txt": "not, a source\n", "returns.1.csv": 'a,b\n"1\n",2\n'}
    for source in SOURCE_SCHEMAS:
        rows = tables[f"raw_{source}"]
        # Deliberately malformed: too few fields, too many, an empty line and a whitespace-only line.
        malformed_rows = [("torn",), (*rows[1], "extra"), (), (" ",)]
        files[f"{source}.1.csv"] = render_csv(source, rows[::2] + malformed_rows)
        files[f"{source}.2.csv"] = "\ufeff" + render_csv(source, rows[1::2], "\r\n")
        files[f"{source}.3.csv"] = render_csv(source, [])
        files[f"{source}.4.csv.tmp"] = render_csv(source, rows[:3])
    return files
