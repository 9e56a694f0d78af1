"""The stored history of movements equals a plain walk, wherever the loads are split into refreshes."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from larder.plans.history import read_movement_history, refresh_movement_history
from larder.sources.schemas import RAW_SCHEMAS
from larder.sources.storage import Warehouse

START = dt.datetime(2024, 5, 1)


def _sent(seed: int) -> list[tuple]:
    """Made-up movements, often sent again, sometimes changed, sometimes twice in one load."""
    rnd = random.Random(seed)
    pick = lambda *values: rnd.choice(values)
    return [(f"T{rnd.randrange(25)}", "S1", pick("S2", "S3"), pick("B1", "B1", None), pick(1, 1, 0, None), pick(None, "", "x", "x "),
             pick(START, START, None), START + dt.timedelta(days=rnd.randrange(9))) for _ in range(160)]


def _walk(rows: list[tuple]) -> set[tuple]:
    low = lambda v: (v is not None, v) if v is not None else (False,)
    best = {}
    for row in rows:
        rank = [low(row[i]) for i in (6, 4, 1, 2, 3, 5)]
        if (row[0], row[7]) not in best or rank > best[row[0], row[7]][0]:
            best[row[0], row[7]] = (rank, row)
    found: dict[str, list] = {}
    for (name, load), (_, row) in sorted(best.items()):
        versions = found.setdefault(name, [])
        if not versions or versions[-1][:7] != list(row[:7]):
            if versions:
                versions[-1][8] = load
            versions.append([*row[:7], load, None])
    return {tuple(v) for versions in found.values() for v in versions}


@pytest.mark.parametrize("cuts", [[], [4], [0, 3, 3, 6]])
def test_refreshes_give_the_whole_history(spark, scratch, cuts):
    rows = _sent(len(cuts))
    sent = spark.createDataFrame(rows, RAW_SCHEMAS["src_inventory_transitions"])
    wh = Warehouse(spark, scratch)
    for cut in [*cuts, 99, 99]:
        refresh_movement_history(wh, sent.where(F.col("LoadedAt") < F.lit((START + dt.timedelta(days=cut)).isoformat()).cast("timestamp_ntz")))
    found = read_movement_history(wh).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _walk(rows)
    last = wh.spark.read.parquet(wh.loads("movement_history")[-1])
    assert last.isEmpty()   # the repeated refresh stores nothing
