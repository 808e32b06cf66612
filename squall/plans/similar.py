"""Past hours whose weather was most like a given one."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Measures that weather is compared by.
COMPARED = ("temp_c", "wind_speed_ms", "visibility_m", "precip_depth_mm", "is_fog", "is_rain", "is_snow", "is_thunder")
#: Hours of similar weather that are compared or passed over together.
BLOCK = 256
#: Scenarios of one airport that a task takes.
SLICE = 20_000


def rounded(distance: np.ndarray) -> np.ndarray:
    """Distances to six decimals, halves away from zero as in Spark's ``round``."""
    scaled = distance * 1e6
    found = np.floor(scaled + 0.5) / 1e6
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-3):
        found[i] = float(Decimal(repr(float(distance[i]))).quantize(Decimal("0.000001"), ROUND_HALF_UP))
    return found


def _blocks(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` (columns of ``points``) halved along their widest measure until each part is a block."""
    if len(rows) <= BLOCK:
        return [rows]
    widest = points[np.ptp(points[:, rows], axis=1).argmax(), rows]
    half = len(rows) // 2
    order = np.argpartition(widest, half)
    return _blocks(points, rows[order[:half]]) + _blocks(points, rows[order[half:]])


def _measures(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.array([table[m].cast(pa.float64()).to_numpy() for m in names]).reshape(len(names), table.num_rows)


def _nearest(scenarios: pa.Table, hours: pa.Table, used: dict[str, float], k: int) -> pa.Table:
    """The ``k`` nearest hours of each scenario at one airport.

    A block whose bounds are farther away than ``k`` hours already found can't hold a nearer one.
    """
    spread = np.array(list(used.values())).reshape(-1, 1)
    points, wanted = _measures(hours, list(used)), _measures(scenarios, list(used))
    missing = np.array([scenarios[m].is_null().to_numpy() for m in used], bool).reshape(wanted.shape)
    times = hours["timestamp"].cast(pa.int64()).to_numpy()
    blocks = _blocks(points / spread, np.arange(hours.num_rows)) if used else [np.arange(hours.num_rows)]
    low, high = (np.array([side(points[:, b], axis=1) for b in blocks]).T for side in (np.min, np.max))

    def length(apart: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        apart = apart / spread
        apart[left_out] = 0.0
        return np.sqrt(np.add.reduce(apart * apart, axis=0))

    places, hour_rows, distances = [], [], []
    for i in range(scenarios.num_rows):
        at, left_out = wanted[:, i : i + 1], missing[:, i]
        bound = length(np.maximum(0.0, np.maximum(low - at, at - high)), left_out)
        first = np.concatenate([blocks[b] for b in np.argsort(bound)[: 1 + 2 * k // BLOCK]])
        close = length(at - points[:, first], left_out)
        farthest = np.partition(close, k - 1)[k - 1] + 2e-6 if len(close) >= k else np.inf
        near = np.concatenate([blocks[b] for b in np.flatnonzero(~(bound > farthest))])
        distance = length(at - points[:, near], left_out)
        kept = ~(distance > farthest)
        near, distance = near[kept], rounded(distance[kept])
        best = np.lexsort((times[near], distance))[:k]
        places.append(np.full(len(best), i))
        hour_rows.append(near[best])
        distances.append(distance[best])
    if not places:  # no scenario fell into this part
        places, hour_rows, distances = [np.array([], int)], [np.array([], int)], [np.array([])]
    found = hours.drop_columns([*COMPARED, "part"]).take(pa.array(np.concatenate(hour_rows)))
    ids = scenarios["scenario_id"].take(pa.array(np.concatenate(places)))
    return found.add_column(0, "distance", pa.array(np.concatenate(distances))).add_column(0, "scenario_id", ids)


def nearest_hours(scenarios: DataFrame, hours: DataFrame, k: int = 10) -> DataFrame:
    """For each scenario the ``k`` hours at its airport with the most similar weather, nearest first.

    The distance is Euclidean over ``COMPARED``, each measure divided by its standard deviation over all
    ``hours`` and left out where the scenario lacks it or the hours never vary in it. Distances
    equal to six decimals go to the earlier hour. Columns of ``hours`` beyond the measures come along.

    A task holds one airport's hours, of which there is one for each hour of the period, and up to about
    ``SLICE`` of its scenarios. Only the nearest hours leave it, never all pairs.
    """
    spread = hours.agg(*(F.stddev_pop(m).alias(m) for m in COMPARED), *(F.min(m).alias(f"{m}_low") for m in COMPARED), *(F.max(m).alias(f"{m}_high") for m in COMPARED)).first()
    used = {m: float(spread[m]) for m in COMPARED if spread[m] is not None and spread[f"{m}_low"] < spread[f"{m}_high"]}
    shared = scenarios.join(hours.select("airport_code").distinct(), "airport_code", "left_semi")
    parts = shared.groupBy("airport_code").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("parts"))
    asked = scenarios.join(parts, "airport_code").select(
        "scenario_id", "airport_code", *COMPARED, F.pmod(F.xxhash64("scenario_id", *COMPARED), "parts").cast("int").alias("part")
    )
    known = hours.join(parts, "airport_code").select(*hours.columns, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = [f for f in hours.schema.fields if f.name not in COMPARED]
    schema = ", ".join(["scenario_id bigint", "distance double", *(f"`{f.name}` {f.dataType.simpleString()}" for f in others)])

    def run(scenarios: pa.Table, hours: pa.Table) -> pa.Table:
        return _nearest(scenarios, hours, used, k)

    keys = ("airport_code", "part")
    pairs = asked.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(run, schema)
    rank = F.row_number().over(Window.partitionBy("scenario_id").orderBy("distance", "timestamp"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)
