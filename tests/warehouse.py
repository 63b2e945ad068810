"""Helpers for populating a directory of Parquet input tables with test data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import count, zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daybook.sources.schemas import SCHEMAS

EARLY_LOAD_DATE = "2023-01-01"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "array<string>": pa.list_(pa.string()),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(5,2)": Decimal,
}


def day(text: str) -> date:
    return date.fromisoformat(text)


class Warehouse:
    """Initially empty Parquet tables, one per ``SCHEMAS`` entry. Each ``add`` writes a new file."""

    def __init__(self, root_dir: Path) -> None:
        self.path = str(root_dir)
        self._file_numbers = count()
        for table in SCHEMAS:
            self.folder(table).mkdir(parents=True)
            self.add(table)

    def folder(self, table: str) -> Path:
        return Path(self.path, f"{table}.parquet")

    def add(self, table: str, *rows: tuple) -> Warehouse:
        """Append rows in schema column order. Dates, timestamps and decimals may be strings.

        Omitted trailing columns are null, except ``loaded_at``, which defaults to
        ``EARLY_LOAD_DATE``.
        """
        columns = {name: [] for name in SCHEMAS[table]}
        for row in rows:
            for (name, dtype), value in zip_longest(SCHEMAS[table].items(), row):
                if name == "loaded_at" and value is None:
                    value = EARLY_LOAD_DATE
                if isinstance(value, str) and dtype in _STRING_PARSERS:
                    value = _STRING_PARSERS[dtype](value)
                columns[name].append(value)
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
        )
        file_path = self.folder(table) / f"part-{next(self._file_numbers):04d}.parquet"
        # Write to a hidden file, then rename it so a running stream never reads a partial file.
        temp_path = file_path.with_name(f".{file_path.name}")
        pq.write_table(pa.table(columns, schema=schema), temp_path)
        temp_path.rename(file_path)
        return self
