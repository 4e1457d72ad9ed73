"""Square latitude/longitude grid cells, indexed from the equator and the prime meridian."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.geometry import Point

# Grid resolutions: a coarse cell is about 1 km wide and a fine cell about 100 m.
COARSE_CELLS_PER_DEGREE = 100
FINE_CELLS_PER_DEGREE = 1000

CELL_IDS_PER_ROW = 1_000_000


def cell_indices(
    point: Point, cells_per_degree: int = COARSE_CELLS_PER_DEGREE
) -> tuple[Column, Column]:
    """Return the row and column indices of the cell containing a point."""
    return F.floor(point.lat * cells_per_degree), F.floor(point.lon * cells_per_degree)


def format_cell_name(row: Column, column: Column) -> Column:
    """Format cell indices as a name such as ``3762:-12238``."""
    return F.concat_ws(":", row.cast("string"), column.cast("string"))


def cell_name_for_point(
    point: Point, cells_per_degree: int = COARSE_CELLS_PER_DEGREE
) -> Column:
    """Return the name of the cell containing a point."""
    return format_cell_name(*cell_indices(point, cells_per_degree))


def cell_id(point: Point, cells_per_degree: int = COARSE_CELLS_PER_DEGREE) -> Column:
    """Return the numeric cell id for valid coordinates. It is cheaper to compare and shuffle than the cell name."""
    row, column = cell_indices(point, cells_per_degree)
    return (
        (row + 90 * cells_per_degree) * CELL_IDS_PER_ROW
        + column
        + 180 * cells_per_degree
    )


def explode_adjacent(index: Column) -> Column:
    """Explode an index into three rows: ``index - 1``, ``index`` and ``index + 1``."""
    return F.explode(
        F.array(F.try_subtract(index, F.lit(1)), index, F.try_add(index, F.lit(1)))
    )
