"""Spatial join of points to the bounding boxes that contain them, for when both sides are large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, greatest, least, lit, log, sequence

# Grid level n has cells of 4**n degrees, from about 27 m up to the whole globe.
_FINEST_LEVEL, _COARSEST_LEVEL = -6, 4


def join_points_to_boxes(points_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Return one row per box and contained point (boundaries inclusive), with the columns of both.

    ``points_df`` has ``latitude`` and ``longitude``; ``boxes_df`` has ``min_lon``, ``min_lat``, ``max_lon`` and
    ``max_lat``. Each box is assigned a grid level at which it spans at most five cells per axis, and each point
    is indexed at every level in use. This turns the range join into an equi-join for boxes of any size.
    """
    valid_boxes_df = boxes_df.where("min_lon <= max_lon AND min_lat <= max_lat")
    extent = greatest(
        _clamp_degrees("max_lon") - _clamp_degrees("min_lon"),
        _clamp_degrees("max_lat") - _clamp_degrees("min_lat"),
        lit(4.0**_FINEST_LEVEL),
    )
    box_levels_df = valid_boxes_df.withColumn(
        "_level", least(floor(log(4.0, extent)), lit(_COARSEST_LEVEL)).cast("int")
    )
    levels = [level for (level,) in box_levels_df.select("_level").distinct().collect()]

    box_cells_df = box_levels_df.withColumn(
        "_x", explode(sequence(_grid_cell("min_lon"), _grid_cell("max_lon")))
    ).withColumn("_y", explode(sequence(_grid_cell("min_lat"), _grid_cell("max_lat"))))
    point_cells_df = (
        points_df.dropna(subset=["latitude", "longitude"])
        .withColumn("_level", explode(lit(levels).cast("array<int>")))
        .withColumns({"_x": _grid_cell("longitude"), "_y": _grid_cell("latitude")})
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast an oversized side.
    return (
        box_cells_df.hint("merge")
        .join(point_cells_df, ["_level", "_x", "_y"])
        .where(
            "longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat"
        )
        .drop("_level", "_x", "_y")
    )


def _clamp_degrees(column: str) -> Column:
    """Clamp to [-360, 360]. Out-of-range coordinates share the outermost cells; the exact filter still applies."""
    return greatest(least(column, lit(360.0)), lit(-360.0))


def _grid_cell(column: str) -> Column:
    return floor(_clamp_degrees(column) / F.pow(4.0, "_level"))
