"""Helpers for building raw test tables. All people, addresses and orders are synthetic."""

import random
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.rules import STATUSES
from tillhouse.sources.schemas import SCHEMAS

EXTRACTED_AT = datetime(2025, 7, 1)
GUEST_USER_ID = 1
BULK_ORDER_ID = 7
STUCK_ORDER_ID = 9


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def append_raw_file(source: str | Path, table: str, rows: list[dict]) -> Path:
    """Atomically add a Parquet file to a raw table. Columns missing from a row are written as null."""
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])),
        table_dir / ".draft",
    )
    return (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_shop(source_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables, creating an empty table for any not provided."""
    for table in SCHEMAS:
        append_raw_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def generate_messy_tables(
    seed: int = 0, size: int = 1500, null_share: float = 0.08
) -> dict[str, list[dict]]:
    """Generate shop tables with a high rate of data quality issues.

    The data has frequent nulls in nullable columns, duplicate keys with conflicting values, and
    timestamps on day and segment boundaries. It is also skewed: one user, two orders and one email
    each account for about a third of a table's rows.
    """
    generator = _MessyShopGenerator(random.Random(seed), size, null_share)
    return {
        "shop_users": generator.with_copies([generator.user() for _ in range(size)]),
        "shop_orders": generator.with_copies(
            [generator.order() for _ in range(2 * size)]
        ),
        "shop_order_items": generator.with_copies(
            [generator.item() for _ in range(3 * size)]
        ),
        "user_updates": generator.feed([generator.user_change() for _ in range(size)]),
        "order_updates": generator.feed([generator.order() for _ in range(size)]),
        "item_updates": generator.feed([generator.item() for _ in range(size)]),
        "country_aliases": [
            {"alias": "VD", "country": "VALDORIA"},
            {"alias": "VALDORIA", "country": "VALDORIA"},
            {"alias": "SÃO VERIM", "country": "VD"},
        ],
    }


@dataclass
class _MessyShopGenerator:
    chance: random.Random
    size: int
    null_share: float

    def one_of(self, *values):
        """Return a random element of ``values``, or None with probability ``null_share``."""
        return (
            None
            if self.chance.random() < self.null_share
            else self.chance.choice(values)
        )

    def key(self, cardinality: int, hot: int | None = None) -> int:
        """Return a random key from about ``cardinality`` values, including the int64 minimum and maximum."""
        if hot is not None and self.chance.random() < 1 / 3:
            return hot
        key = self.chance.randrange(-3, cardinality)
        return {-3: -(2**63), -2: 2**63 - 1}.get(key, key)

    def moment(self) -> datetime | None:
        boundary_days = self.chance.choice(
            [-40, -1, 0, 1, 3, 4, 7, 8, 30, 31, 90, 91, 92, 181, 182, 365, 366, 1100]
        )
        days_ago = self.chance.choice(
            [boundary_days, self.chance.randrange(700), self.chance.randrange(200)]
        )
        time_of_day_us = self.chance.choice(
            [0, 86_399_999_999, self.chance.randrange(86_400) * 1_000_000]
        )
        return self.one_of(
            EXTRACTED_AT - timedelta(days_ago) + timedelta(microseconds=time_of_day_us)
        )

    def lifecycle(self) -> dict:
        created_at = self.moment()
        timestamps = {
            column: self.one_of(
                (created_at or EXTRACTED_AT)
                + timedelta(hours=self.chance.randrange(-30, max_hours))
            )
            for column, max_hours in (
                ("shipped_at", 150),
                ("delivered_at", 300),
                ("returned_at", 3000),
            )
        }
        return {"created_at": created_at, **timestamps}

    def user(self) -> dict:
        email = f"box{self.key(self.size, hot=0)}@shop.example"
        return {
            "id": self.one_of(self.key(self.size)),
            "email": self.one_of(
                email,
                email,
                f" {email.upper()} ",
                f"\t{email}",
                " ",
                'é,"\r\n@shop.example',
            ),
            "first_name": self.one_of(
                "Ana", "ANA ", "Aná", "Anna", "Jo", "Жора", "J", "😀na", ""
            ),
            "last_name": self.one_of(
                "Lima",
                "lima",
                "Limas",
                "Mali",
                "Li ma",
                "L",
                "Vale" * 20,
                "Vale" * 19 + "ale",
            ),
            "age": self.one_of(-1, 0, 17, 18, 25, 26, 35, 36, 45, 46, 60, 61, 120, 121),
            "gender": self.one_of("F", "M", " f", ""),
            "country": self.one_of(
                "Valdoria",
                " valdoria ",
                "VD",
                "vd\t",
                "\u00a0VD",
                "São Verim",
                "Лорвания",
                " ",
            ),
            "state": self.one_of("North", " north", "Sül"),
            "city": self.one_of("Olunor", "olunor", "Talemar"),
            "postal_code": self.one_of(
                "01001", " 01001", " ", *[f"{self.key(self.size // 10):05d}"] * 5
            ),
            "created_at": self.moment(),
        }

    def user_change(self) -> dict:
        user_id = self.one_of(self.key(self.size // 3, hot=GUEST_USER_ID))
        deleted = self.chance.random() < 0.2
        return {**({} if deleted else self.user()), "id": user_id, "deleted": deleted}

    def order(self) -> dict:
        return {
            "order_id": self.key(2 * self.size, hot=STUCK_ORDER_ID),
            "user_id": self.one_of(self.key(self.size // 2, hot=GUEST_USER_ID)),
            "status": self.chance.choice([*STATUSES, "complete"]),
            "num_of_item": self.one_of(0, 1, 2, 3),
            **self.lifecycle(),
        }

    def item(self) -> dict:
        price = pa.scalar(
            self.chance.randrange(-500, 30_000) / 100, pa.float32()
        ).as_py()
        return {
            "id": self.one_of(self.key(3 * self.size)),
            "order_id": self.one_of(self.key(self.size, hot=BULK_ORDER_ID)),
            "user_id": self.one_of(self.key(self.size // 2, hot=GUEST_USER_ID)),
            "product_id": self.one_of(self.key(80, hot=0)),
            "status": self.one_of(
                *STATUSES, "Complete", "returned", "Returned ", "On hold"
            ),
            "sale_price": self.one_of(
                price, price, price, 0.0, 0.125, -0.375, 50.0, 200.0
            ),
            **self.lifecycle(),
        }

    def feed(self, rows: list[dict]) -> list[dict]:
        """Build a change feed with out-of-order events, frequent timestamp ties and some duplicates."""
        events = [
            {
                "update_id": update_id,
                "updated_at": EXTRACTED_AT
                + timedelta(minutes=210 * self.chance.randrange(60)),
                **row,
            }
            for update_id, row in enumerate(rows)
        ]
        return self.with_copies(events)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.chance.choices(rows, k=len(rows) // 15)
