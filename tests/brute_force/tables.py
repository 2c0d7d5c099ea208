from collections import defaultdict, namedtuple
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

MICROS_PER_SECOND = 1_000_000


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to named tuples, with timestamps in microseconds since the epoch."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*values) for values in zip(*(column.to_pylist() for column in columns))
    ]


@dataclass(frozen=True)
class Tables:
    folder: str

    @cache
    def __getitem__(self, name: str) -> list[tuple]:
        return arrow_to_rows(pq.read_table(f"{self.folder}/{name}.parquet"))


def group_by(rows, key, value=lambda row: row) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return groups


def mean(values):
    values = [value for value in values if value is not None]
    return sum(values) / len(values) if values else None


def safe_divide(numerator, denominator) -> float:
    return numerator / denominator if denominator else 0.0


def to_utc_datetime(micros: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)


def format_utc(micros: int) -> str:
    return to_utc_datetime(micros).strftime("%Y-%m-%d %H:%M:%S")
