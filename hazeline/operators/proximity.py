"""Exact nearest-neighbour search and distance clustering on the globe, without a cross join.

Both operators find candidates with an equi-join on grid cells. Dense cells are recursively split into
bounding boxes, and the search prunes boxes that cannot affect the result. Individual points are only
compared within boxes of at most ``leaf_size`` points, so a dense city costs a few more joins rather
than a quadratic task. Positions are 3D Cartesian points, as returned by ``geo.to_cartesian``.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    struct,
    when,
    xxhash64,
)

from hazeline.functions.geo import (
    AXES,
    chord_to_arc_km,
    chord_distance,
    min_box_distance,
    arc_to_chord,
)
from hazeline.operators.components import connected_components
from hazeline.operators.frames import skew_join, union_by_name
from hazeline.operators.ranking import first_row_per_key
from hazeline.sources.scratch import ScratchFolder, checkpointed

# Compare distances at micrometre precision so that floating-point noise doesn't break ties.
_TOLERANCE_KM = 1e-9


def find_nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    target_id: str,
    radius_km: float,
    leaf_size: int = 64,
) -> DataFrame:
    """Find the nearest target within ``radius_km`` of each distinct ``point`` in ``probes``.

    Returns ``point``, ``target_id`` and the great-circle ``distance_km``. Ties go to the smallest id.
    Probes with no target in range are omitted.
    """
    max_chord = arc_to_chord(radius_km) + _TOLERANCE_KM
    cell_size = 2 * max_chord
    target_points = targets.groupBy("point").agg(F.min(target_id).alias(target_id))
    target_points = target_points.withColumn(
        "box", xxhash64(*(floor(col("point")[axis] / cell_size) for axis in AXES))
    )
    levels, leaves = _build_box_tree(checkpointed(target_points), leaf_size)

    # Cells are twice as wide as the search radius, so each probe only searches two cells per axis.
    probe = col("probe")
    corner = [floor((probe[axis] - max_chord) / cell_size) for axis in AXES]
    probe_boxes = (
        probes.select(col("point").alias("probe"))
        .distinct()
        .withColumn("box", _explode_cell_block(corner))
    )
    for boxes in levels:
        upper_bound = F.min(chord_distance(probe, col("sample"))).over(
            Window.partitionBy("probe")
        )
        lower_bound = min_box_distance(probe, probe, col("low"), col("high"))
        probe_boxes = (
            probe_boxes.toDF("probe", "parent")
            .join(boxes, "parent")
            .where(lower_bound <= max_chord)
            .withColumn("promising", lower_bound <= upper_bound + 2 * _TOLERANCE_KM)
            .where("promising")
            .select("probe", "box")
        )

    candidates = probe_boxes.join(leaves, "box").withColumn(
        "chord", chord_distance(probe, col("point"))
    )
    within_radius = candidates.where(col("chord") <= max_chord)
    nearest = first_row_per_key(
        within_radius, ["probe"], [rint(col("chord") / _TOLERANCE_KM), target_id]
    )
    return nearest.select(
        probe.alias("point"),
        target_id,
        chord_to_arc_km(col("chord")).alias("distance_km"),
    )


def cluster_by_distance(
    df: DataFrame, radius_km: float, step: str | None = None, leaf_size: int = 16
) -> DataFrame:
    """Add a ``cluster`` id shared by all transitively linked rows (single-linkage clustering).

    Two rows are linked if their ``point``s are at most ``radius_km`` apart and, when ``step`` names an
    integer column, their steps differ by at most 1.

    Grid cells are small enough that all rows in the same cell and step are linked. Cells can therefore
    serve as the graph's nodes, and one pair of points within the radius is enough to link two cells.
    """
    max_chord = arc_to_chord(radius_km) + _TOLERANCE_KM
    cell_size = max_chord / math.sqrt(3)
    indices = [floor(col("point")[axis] / cell_size).alias(axis) for axis in AXES]
    time_step = col(step) if step else lit(0)
    gridded_df = df.withColumn(
        "_cell", struct(*indices, time_step.cast("long").alias("step"))
    )
    cell_points = gridded_df.select("_cell", "point").distinct()
    cells = checkpointed(
        _bounding_boxes(cell_points, "_cell").withColumn(
            "box", monotonically_increasing_id()
        )
    )
    cell_ids = cells.select("_cell", "box")

    pairs = _find_neighbouring_cells(cells, steps_ahead=[0, 1] if step else [0])
    edges = _find_linked_cells(
        pairs,
        skew_join(cell_points, cell_ids, ["_cell"]).select("box", "point"),
        max_chord,
        leaf_size,
    )
    clusters = cell_ids.join(
        connected_components(edges).toDF("box", "component"), "box", "left"
    )
    clusters = clusters.select("_cell", coalesce("component", "box").alias("cluster"))
    return skew_join(gridded_df, clusters, ["_cell"]).drop("_cell")


def _find_neighbouring_cells(cells: DataFrame, steps_ahead: list[int]) -> DataFrame:
    """Return each candidate pair of linked cells once, as the structs ``a`` and ``b``.

    Linked cells are at most two apart along each axis. That range spans two blocks of four cells,
    and the number of cells per block is bounded regardless of the row count.
    """
    cell_struct = struct("_cell", "box", "low", "high", "sample")
    a, b = col("a._cell"), col("b._cell")
    target_cells = cells.select(cell_struct.alias("b")).select(
        "b",
        b["step"].alias("step"),
        xxhash64(*(floor(b[axis] / 4) for axis in AXES)).alias("block"),
    )
    probe_cells = (
        cells.select(cell_struct.alias("a"))
        .withColumn(
            "step", explode(array(*(a["step"] + offset for offset in steps_ahead)))
        )
        .withColumn(
            "block", _explode_cell_block([floor((a[axis] - 2) / 4) for axis in AXES])
        )
    )
    is_ordered_pair = (a["step"] < b["step"]) | (col("a.box") < col("b.box"))
    return (
        probe_cells.join(target_cells, ["step", "block"])
        .where(is_ordered_pair)
        .select("a", "b")
    )


def _find_linked_cells(
    pairs: DataFrame, points: DataFrame, max_chord: float, leaf_size: int
) -> DataFrame:
    """Return the ids ``a`` and ``b`` of cell pairs that have points within ``max_chord`` of each other."""
    a, b = col("a"), col("b")
    boxes_in_range = (
        min_box_distance(a["low"], a["high"], b["low"], b["high"]) <= max_chord
    )
    samples_in_range = chord_distance(a["sample"], b["sample"]) <= max_chord
    edge_key = ["cell_a", "cell_b"]

    def classify_pairs(box_pairs: DataFrame) -> DataFrame:
        classified = box_pairs.where(boxes_in_range).select(
            *edge_key, a["box"], b["box"], samples_in_range
        )
        return checkpointed(classified.toDF(*edge_key, "box_a", "box_b", "certain"))

    pairs = classify_pairs(pairs.withColumns({"cell_a": a["box"], "cell_b": b["box"]}))
    edge_dfs = [pairs.where("certain").select(*edge_key)]
    unresolved = pairs.where("NOT certain")

    unresolved_boxes = unresolved.select(
        explode(array("box_a", "box_b")).alias("box")
    ).distinct()
    levels, leaves = _build_box_tree(
        checkpointed(points.join(unresolved_boxes, "box", "left_semi")), leaf_size
    )
    for boxes in levels:
        children = boxes.select("parent", struct("box", "low", "high", "sample"))
        pairs = classify_pairs(
            unresolved.join(children.toDF("box_a", "a"), "box_a").join(
                children.toDF("box_b", "b"), "box_b"
            )
        )
        edge_dfs.append(pairs.where("certain").select(*edge_key).distinct())
        unresolved = pairs.join(edge_dfs[-1], edge_key, "left_anti")

    point_pairs = unresolved.join(leaves.toDF("box_a", "a"), "box_a").join(
        leaves.toDF("box_b", "b"), "box_b"
    )
    edge_dfs.append(
        point_pairs.where(chord_distance(a, b) <= max_chord)
        .select(*edge_key)
        .distinct()
    )
    return union_by_name(edge_dfs).toDF("a", "b")


def _build_box_tree(
    points: DataFrame, leaf_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Recursively split each ``box`` of distinct points until none holds more than ``leaf_size``.

    Returns the boxes of each level with their ``parent``, and the points with their leaf box.
    An oversized box is split into up to four parts per axis, each a quarter of its longest edge. Any
    other box carries over as its own child. Splitting stops at one micrometre, which bounds the depth.
    """
    other_cols = [name for name in points.columns if name != "box"]
    low = col("low")
    high = col("high")
    point = col("point")
    child_width = greatest(*(high[axis] - low[axis] for axis in AXES)) / 4
    child_id = xxhash64(
        "box",
        *(
            least(floor((point[axis] - low[axis]) / child_width), lit(3))
            for axis in AXES
        ),
    )

    levels, boxes = [], _bounding_boxes(points, "box")
    with ScratchFolder(points.sparkSession) as scratch:
        while not (
            oversized := boxes.where(
                (col("size") > leaf_size) & (child_width > _TOLERANCE_KM)
            )
        ).isEmpty():
            with_bounds = skew_join(
                points, oversized.select("box", "low", "high"), ["box"], "left"
            )
            new_box = when(low.isNull(), col("box")).otherwise(child_id)
            points = scratch.keep(
                with_bounds.select(
                    col("box").alias("parent"), new_box.alias("box"), *other_cols
                )
            )
            boxes = checkpointed(_bounding_boxes(points, "parent", "box"))
            levels.append(boxes)
        leaves = points.select("box", *other_cols)
        return levels, checkpointed(leaves) if levels else leaves


def _bounding_boxes(points: DataFrame, *key: str) -> DataFrame:
    """Return the point count, the ``low`` and ``high`` bounding-box corners and a ``sample`` point per key."""
    point = col("point")
    return points.groupBy(*key).agg(
        count("*").alias("size"),
        struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
        F.min(point).alias("sample"),
    )


def _explode_cell_block(corner: list[Column]) -> Column:
    """Explode into the hashed indices of the 2 x 2 x 2 block of cells starting at ``corner``."""
    x, y, z = ((index, index + 1) for index in corner)
    return explode(array(*(xxhash64(*cell) for cell in product(x, y, z))))
