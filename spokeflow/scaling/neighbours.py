"""Candidate generation for exact nearest-neighbour search, via equi-joins on a multi-level grid."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.sources.scratch import materialize

# Level n has cells 2^n wide. Coordinates lie within [-1, 1], so the top level is a single cell.
_FINEST_LEVEL, _TOP_LEVEL = -44, 3
_LEVELS_PER_PASS = 12
_EPSILON = "1e-14"
_SALT_BUCKETS = 8


def find_candidate_pairs(
    points: DataFrame, sites: DataFrame, count: int, dimensions: int
) -> DataFrame:
    """Pair each point with a small set of sites that includes its `count` nearest and any ties.

    `points.point` and `sites.site` are arrays of coordinates within [-1, 1], unique within each
    input; other columns are passed through. `sites` is scanned more than once.

    The smallest enclosing cell with at least `count` sites bounds a point's search radius, and
    only cells within that radius are probed. Cell size therefore adapts to local density, and
    rows are replicated only to the grid levels in use.
    """
    axes = range(dimensions)

    def norm_sql(template: str) -> str:
        return (
            f"sqrt({' + '.join(f'pow({template.format(axis)}, 2)' for axis in axes)})"
        )

    boxes, box_levels = _compute_bounding_boxes(sites, count, axes)
    max_distance_sql = norm_sql("greatest(point[{0}] - _low{0}, _high{0} - point[{0}])")
    search_radii = materialize(
        _assign_grid_cells(points, "point", box_levels, axes)
        .join(boxes.hint("merge"), _cell(axes))
        .groupBy(*points.columns)
        .agg(F.expr(f"min({max_distance_sql}) + {_EPSILON} AS _reach"))
        .selectExpr(
            "*", f"int(greatest({_FINEST_LEVEL}, ceil(log2(_reach)))) AS _level"
        )
    )

    probes = search_radii.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
    )
    for axis in axes:
        first = _cell_index_sql(f"point[{axis}] - _reach")
        last = _cell_index_sql(f"point[{axis}] + _reach")
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _cell{axis}"
        )
    probed_levels = search_radii.agg(F.collect_set("_level")).first()[0]
    site_cells = _assign_grid_cells(sites, "site", probed_levels, axes)
    salted_sites = site_cells.selectExpr(
        "*", f"pmod(hash(site), {_SALT_BUCKETS}) AS _salt"
    )
    return (
        probes.join(salted_sites.hint("merge"), [*_cell(axes), "_salt"])
        .filter(f"{norm_sql('point[{0}] - site[{0}]')} <= _reach")
        .select(*points.columns, *sites.columns)
    )


def _compute_bounding_boxes(
    sites: DataFrame, count: int, axes: range
) -> tuple[DataFrame, list[int]]:
    """Return site bounding boxes for cells with at least `count` sites, and those cells' levels.

    Refinement stops when no such cell contains multiple sites. A level is skipped if its cell and
    site counts match its parent level's, since any enclosing cell gives a valid search radius.
    """
    box_dfs, level_stats = [], {}
    for coarsest_level in range(_TOP_LEVEL, _FINEST_LEVEL, -_LEVELS_PER_PASS):
        levels = range(coarsest_level, coarsest_level - _LEVELS_PER_PASS, -1)
        boxes = materialize(
            _assign_grid_cells(sites, "site", levels, axes)
            .groupBy(*_cell(axes))
            .agg(
                F.expr("count(*) AS _sites"),
                *(F.expr(f"min(site[{axis}]) AS _low{axis}") for axis in axes),
                *(F.expr(f"max(site[{axis}]) AS _high{axis}") for axis in axes),
            )
            .filter(f"_sites >= {count} OR _level = {_TOP_LEVEL}")
        )
        box_dfs.append(boxes)
        level_counts = (
            boxes.groupBy("_level").agg(F.count("*"), F.sum("_sites")).collect()
        )
        level_stats |= {
            level: (num_cells, num_sites)
            for level, num_cells, num_sites in level_counts
        }
        num_cells, num_sites = level_stats.get(levels[-1], (0, 0))
        if num_cells == num_sites:
            break
    box_levels = [
        level
        for level in level_stats
        if level_stats[level] != level_stats.get(level + 1)
    ]
    return (
        reduce(lambda a, b: a.union(b), box_dfs).filter(
            F.col("_level").isin(box_levels)
        ),
        box_levels,
    )


def _assign_grid_cells(
    df: DataFrame, position_column: str, levels: Iterable[int], axes: range
) -> DataFrame:
    level = F.explode(F.lit(sorted(levels)).cast("array<int>")).alias("_level")
    indices = (
        f"{_cell_index_sql(f'{position_column}[{axis}]')} AS _cell{axis}"
        for axis in axes
    )
    return df.select("*", level).selectExpr("*", *indices)


def _cell(axes: range) -> list[str]:
    return ["_level", *(f"_cell{axis}" for axis in axes)]


def _cell_index_sql(coordinate: str) -> str:
    return f"floor(({coordinate} + 1) / pow(2, _level))"
