"""Numbered cluster centres and nearest-centre assignment using generated SQL expressions."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_min, expr, get, sort_array, sqrt

from buyerscope.operators.bounded import collect_small
from buyerscope.operators.scaling import SCALED_COLUMNS

COORDINATES = ("recency_z", "frequency_z", "monetary_z")


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centres in z-score space, one per row of ``points``, sorted by cluster number."""

    numbers: tuple[int, ...]
    points: np.ndarray

    def __post_init__(self) -> None:
        if not self.numbers or not np.isfinite(self.points).all():
            raise ValueError(
                "At least one centre is needed, and all coordinates must be finite."
            )

    @classmethod
    def numbered(cls, points: Iterable[Iterable[float]]) -> "Centres":
        """Create centres with consecutive cluster numbers starting at 0."""
        array = np.array(points, dtype=float)
        return cls(tuple(range(len(array))), array)

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Centres":
        points = {row.cluster_no: [row[name] for name in COORDINATES] for row in rows}
        clusters = tuple(sorted(points))
        return cls(
            clusters, np.array([points[cluster] for cluster in clusters], dtype=float)
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Centres":
        """Read a table of ``cluster_no``, ``recency_z``, ``frequency_z`` and ``monetary_z``."""
        return cls.from_rows(
            collect_small(df.select("cluster_no", *COORDINATES), "centres")
        )

    @classmethod
    def from_record(cls, record: dict) -> "Centres":
        return cls(tuple(record["numbers"]), np.array(record["points"], dtype=float))

    def to_record(self) -> dict:
        return {"numbers": list(self.numbers), "points": self.points.tolist()}

    def distances(self) -> Column:
        """Return an array of (squared_distance, cluster), one per centre, for a z-scored row."""
        structs = [
            _distance_struct_sql(cluster, [f"{value!r}D" for value in point])
            for cluster, point in zip(self.numbers, self.points.tolist(), strict=True)
        ]
        return expr(f"array({', '.join(structs)})")

    def nearest(self) -> Column:
        """Return the nearest centre's (squared_distance, cluster); ties go to the lowest number."""
        return array_min(self.distances())


def assign_clusters(scaled: DataFrame, centres: Centres) -> DataFrame:
    """Add a ``cluster`` column with the number of the nearest centre."""
    return scaled.withColumn("cluster", centres.nearest()["cluster"])


def nearest_centre_index(column: str, max_centres: int) -> Column:
    """Return the nearest centre's index in an array column of up to ``max_centres`` points."""
    structs = [
        _distance_struct_sql(
            index,
            [
                f"nvl(get({column}, {index})[{axis}], double('inf'))"
                for axis in range(3)
            ],
        )
        for index in range(max_centres)
    ]
    return expr(f"array_min(array({', '.join(structs)})).cluster")


def find_two_nearest_centres(scaled: DataFrame, centres: Centres) -> DataFrame:
    """Return each customer's two nearest centres and distances, to gauge assignment confidence."""
    nearest, second_nearest = (get("by_distance", index) for index in (0, 1))
    return scaled.withColumn("by_distance", sort_array(centres.distances())).select(
        "customer_id",
        nearest["cluster"].alias("cluster"),
        sqrt(nearest["squared_distance"]).alias("distance"),
        second_nearest["cluster"].alias("next_cluster"),
        sqrt(second_nearest["squared_distance"]).alias("next_distance"),
    )


def _distance_struct_sql(cluster: int, coordinates: list[str]) -> str:
    diffs = [
        f"({name} - {value})"
        for name, value in zip(SCALED_COLUMNS, coordinates, strict=True)
    ]
    squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
    return f"struct({squared_distance} AS squared_distance, {cluster}L AS cluster)"
