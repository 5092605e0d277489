"""Cut a stored table into ordered part files, as a stream source would receive them."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def write_parts(src: str, dest_dir: str, name: str, order: list[str], n_parts: int, first: int = 0, last: int | None = None) -> None:
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // n_parts)
    last = n_parts if last is None else last
    os.makedirs(dest_dir, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(dest_dir, f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
