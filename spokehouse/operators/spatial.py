"""Exact distance joins, implemented as equi-joins on grid cells to avoid a cross join.

Points have ``latitude`` and ``longitude``; sites have ``site_latitude`` and ``site_longitude``.
Grid cells are cubes in Earth-centred coordinates, so they behave the same anywhere on the globe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.geo import (
    to_cartesian,
    chord_length_m,
    distance_m,
    has_valid_coordinates,
)
from spokehouse.operators.groups import first_per_key
from spokehouse.operators.joins import repartition_across_cores
from spokehouse.sources.work import materialize, materialize_partitions

_AXES = "xyz"

# A cell at level n is a cube with edges of 2**n metres. The root cell contains the Earth, and the
# lower levels subdivide it into cells from about 2,000 km down to 8 m. Points in the same cell at
# the finest block level form a block.
_ROOT_LEVEL = 24
_BLOCK_LEVELS = (21, 18, 15, 13, 11, 9, 7)
_POINT_LEVELS = (5, 3)
_LEVELS = _BLOCK_LEVELS + _POINT_LEVELS


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    is_valid = has_valid_coordinates("latitude", "longitude")
    position = to_cartesian("latitude", "longitude")
    return points.withColumns(
        {axis: when(is_valid, value) for axis, value in position.items()}
    )


def _prepare_sites(sites: DataFrame) -> DataFrame:
    position = to_cartesian("site_latitude", "site_longitude")
    valid_sites = sites.filter(has_valid_coordinates("site_latitude", "site_longitude"))
    return valid_sites.withColumns(
        {f"site_{axis}": value for axis, value in position.items()}
    )


def _length(component_sql: str) -> Column:
    """Compute a vector's Euclidean norm from a SQL template for its component on axis ``{0}``."""
    squares = (f"({component_sql}) * ({component_sql})".format(axis) for axis in _AXES)
    return expr(f"sqrt({' + '.join(squares)})")


def _distance_to_site() -> Column:
    return _length("{0} - site_{0}")


def join_sites_within_radius(
    points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join each point to every site within ``radius_m`` metres. Invalid coordinates never match.

    Cells are as wide as the search diameter, so each point probes two cells along each axis.
    """
    cell_width = 2 * radius_m + 1
    cell_columns = [f"cell_{axis}" for axis in _AXES]
    point_cells = _with_cartesian_coords(points)
    site_cells = _prepare_sites(sites)
    for axis, cell_col in zip(_AXES, cell_columns):
        lower_cell = floor(col(axis) / cell_width - 0.5)
        point_cells = point_cells.withColumn(
            cell_col, explode(array(lower_cell, lower_cell + 1))
        )
        site_cells = site_cells.withColumn(
            cell_col, floor(col(f"site_{axis}") / cell_width)
        )
    matches = point_cells.join(site_cells, cell_columns).filter(
        _distance_to_site() <= chord_length_m(radius_m)
    )
    return matches.select(*points.columns, *sites.columns)


def find_nearest_site(
    points: DataFrame, sites: DataFrame, point_id: str, site_id: str
) -> DataFrame:
    """Return each point's id, its nearest site's id and the ``distance_m``, with no radius limit.

    Ties are broken by the lowest site id. The site id and distance are null if the point has
    invalid coordinates or there are no sites. The search descends a hierarchical grid, pruning
    cells that lie entirely farther away than a known site. It therefore visits only a few cells
    per level, whether the point is among dense sites or far from any. Neighbouring points are
    searched together as one block at the coarser levels.
    """
    positions = sites.groupBy("site_latitude", "site_longitude").agg(
        F.min(site_id).alias(site_id)
    )
    positions = materialize(_prepare_sites(positions), "sites")
    cells_by_level = materialize_partitions(
        _build_cell_index(positions), "cubes", "level", _LEVELS
    )
    points = _with_cartesian_coords(points.select(point_id, "latitude", "longitude"))
    points = points.withColumn("block", expr(_cell_id_sql(_BLOCK_LEVELS[-1])))

    blocks = repartition_across_cores(
        _compute_block_bounds(points), "block"
    ).withColumn("parent", expr(_cell_id_sql(_ROOT_LEVEL)))
    for level in _BLOCK_LEVELS:
        blocks = _refine_candidate_cells(
            blocks, "block", cells_by_level[level], slack=col("span")
        )
    candidates = points.join(
        materialize(blocks.select("block", "parent"), "blocks"), "block", "left"
    )
    candidates = repartition_across_cores(candidates, point_id)
    for level in _POINT_LEVELS:
        candidates = _refine_candidate_cells(
            candidates, point_id, cells_by_level[level], slack=lit(0)
        )

    site_cells = positions.withColumn(
        "parent", expr(_cell_id_sql(_LEVELS[-1], "site_"))
    )
    distance = distance_m("latitude", "longitude", "site_latitude", "site_longitude")
    candidate_sites = candidates.join(site_cells, "parent", "left")
    distances = candidate_sites.select(point_id, site_id, distance.alias("distance_m"))
    return first_per_key(distances, [point_id], ["distance_m", site_id])


def _compute_block_bounds(points: DataFrame) -> DataFrame:
    """Compute the centre and diameter of a bounding sphere for each block's points."""
    centre = [expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in _AXES]
    diameter = _length("max({0}) - min({0})")
    return (
        points.filter(isnotnull("block"))
        .groupBy("block")
        .agg(diameter.alias("span"), *centre)
    )


def _refine_candidate_cells(
    candidates: DataFrame, key: str, cells: DataFrame, slack: Column
) -> DataFrame:
    """Replace each key's ``parent`` cells with the children that may contain its nearest site."""
    distance_to_cell = _length("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
    # Allow 1 mm for rounding error, so that sites tied with the nearest are not pruned.
    search_radius = (
        F.min(_distance_to_site()).over(Window.partitionBy(key)) + slack + 0.001
    )
    return (
        candidates.join(cells, "parent", "left")
        .withColumn("reach", search_radius)
        .filter(isnull("reach") | (distance_to_cell <= col("reach")))
        .withColumn("parent", col("cube"))
        .select(candidates.columns)
    )


def _cell_id_sql(level: int, prefix: str = "") -> str:
    """Build SQL for a position's cell id at ``level``, packing three 21-bit grid indices."""
    indices = [
        f"shiftright(floor({prefix}{axis}) + {2 ** (_ROOT_LEVEL - 1)}, {level})"
        for axis in _AXES
    ]
    return " + ".join(
        f"shiftleft({index}, {21 * i})" for i, index in enumerate(indices)
    )


def _build_cell_index(positions: DataFrame) -> DataFrame:
    """Index each level's non-empty cells with their sites' bounding box and one sample site."""
    stack_args = ", ".join(
        f"{level}, {_cell_id_sql(parent_level, 'site_')}, {_cell_id_sql(level, 'site_')}"
        for parent_level, level in zip((_ROOT_LEVEL, *_LEVELS), _LEVELS)
    )
    site_columns = [f"site_{axis}" for axis in _AXES]
    return (
        positions.selectExpr(
            *site_columns,
            f"stack({len(_LEVELS)}, {stack_args}) AS (level, parent, cube)",
        )
        .groupBy("level", "parent", "cube")
        .agg(
            *[F.min(f"site_{axis}").alias(f"low_{axis}") for axis in _AXES],
            *[F.max(f"site_{axis}").alias(f"high_{axis}") for axis in _AXES],
            min_by(struct(*site_columns), xxhash64(*site_columns)).alias("sample"),
        )
        .select("*", "sample.*")
        .drop("sample")
    )
