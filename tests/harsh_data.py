"""A harsher copy of a data folder. All damage in it is made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.sources.feeds import FEED_SCHEMAS, get_feed_path

_NON_NULL_COLUMNS = {"record_id", "delivery_no", "delivered_at", "rideid"}

# Assigned to about a third of the rows to simulate data skew.
_HOT_KEY_VALUES = {
    "pickuplocationid": 77,
    "droplocationid": 1,
    "cabnumber": " cab-hot",
    "driverlicensenumber": "CAB-HOT ",
}

_EDGE_CASE_FILES = {
    "spaced name+100%é.csv": [
        'Trip_Type,"fare, net",vendorid,VENDORID',
        '1,"2,5",3,4',
        "   ",
        '"",12f,+7,back\\slash,"ends in \\",2147483648,٣,1.0,1e3,.5,5.,0x1p3,1d',
        "# no comment,2025-02-30 00:00:00,2025-01-05 24:00:00",
    ],
    "numbers.csv": ["a,b,c,d", "1,1,1,", "2,2147483648,9223372036854775808,"],
}


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Write every feed in random order, with nulls, duplicates, hot keys and non-finite numbers."""
    rng = random.Random(7)
    for feed in FEED_SCHEMAS:
        table = pq.read_table(get_feed_path(data_dir, feed))
        rows = table.to_pylist()
        if feed == "green_lines":
            rows += [
                {"file_name": file_name, "line_no": line_no, "line": line}
                for file_name, lines in _EDGE_CASE_FILES.items()
                for line_no, line in enumerate(lines, 1)
            ]
        elif not feed.endswith("_lines"):
            rows = [_corrupt_row(row, rng) for row in rows]
            if "record_id" not in table.column_names:
                rows += rng.sample(rows, len(rows) // 10) + [rows[40]] * (
                    len(rows) // 10
                )
        rng.shuffle(rows)
        dirty_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            dirty_table, get_feed_path(str(output_dir), feed), write_statistics=False
        )
    return str(output_dir)


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    if rng.random() < 1 / 3:
        row |= {name: value for name, value in _HOT_KEY_VALUES.items() if name in row}
    for name, value in row.items():
        if name in _NON_NULL_COLUMNS or value is None:
            continue
        if rng.random() < 0.02:
            row[name] = None
        elif name in ("totalamount", "tipamount") and rng.random() < 0.002:
            row[name] = rng.choice([math.nan, math.inf])
        elif name in ("pickuptime", "droptime") and rng.random() < 0.2:
            row[name] = value + timedelta(microseconds=rng.randrange(1_000_000))
    return row
