"""Small edge-case input tables. All content, including the corrupted files, is synthetic."""

import random
from pathlib import Path

from tests.awkward import deliveries, readings, releases, requests, runs
from tests.support import write_table
from wearwise.sources.tables import SCHEMAS


def write_awkward(folder: Path) -> None:
    rng = random.Random(7)
    rows_by_table = {name: [] for name in SCHEMAS}
    for module in (readings, deliveries, requests, runs, releases):
        for name, rows in module.tables(rng).items():
            rows_by_table[name] += rows
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def write_empty(folder: Path) -> None:
    for name in SCHEMAS:
        write_table(folder, name, [])
