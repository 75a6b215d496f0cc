"""2D density of readings for the temperature and speed-torque feature pairs."""

from pyspark.sql import DataFrame, Row

from wearwise.functions.sql import (
    explode_structs,
    literal,
    to_named_columns,
    named_struct,
)

# The x and y columns of each feature pair.
FEATURE_PAIRS = {
    "temperatures": ("air_temperature_k", "process_temperature_k"),
    "speed_torque": ("rotational_speed_rpm", "torque_nm"),
}
# Number of bins along x and y; the ratio is close to sqrt(3), as required for regular hexagons.
HEXBIN_GRID_SIZE = (34, 19)


def build_bounds_aggregates(condition: str = "true") -> dict[str, str]:
    """Build a [min, max] aggregate expression for each measure in ``FEATURE_PAIRS``."""
    values = {
        name: f"if({condition}, double({name}), NULL)"
        for axes in FEATURE_PAIRS.values()
        for name in axes
    }
    return {
        f"{name}_extremes": f"array(min({sql}), max({sql}))"
        for name, sql in values.items()
    }


def count_by_hexbin(df: DataFrame, bounds: Row | None = None) -> DataFrame:
    """Count rows per feature pair and hexbin, on a grid bounded by ``build_bounds_aggregates``.

    Hexagon centers form two rectangular lattices, offset by half a step. Each point is assigned to
    the nearest center in either lattice, with ties going to the second lattice.
    """
    bounds = bounds or df.select(*to_named_columns(**build_bounds_aggregates())).first()

    def axis_sql(measure: str, num_bins: int) -> str:
        low, high = (bound or 0.0 for bound in bounds[f"{measure}_extremes"] or (0, 0))
        low, step = literal(low), literal((high - low) / num_bins or 1.0)
        return named_struct(at=f"({measure} - {low}) / {step}", low=low, step=step)

    pair_structs = (
        named_struct(
            plane=literal(pair_name),
            x=axis_sql(x, HEXBIN_GRID_SIZE[0]),
            y=axis_sql(y, HEXBIN_GRID_SIZE[1]),
        )
        for pair_name, (x, y) in FEATURE_PAIRS.items()
    )

    def squared_distance_sql(center_template: str) -> str:
        du, dv = (
            f"({coord} - {center_template.format(coord)})" for coord in ("x.at", "y.at")
        )
        return f"{du} * {du} + 3 * ({dv} * {dv})"

    base_center = "rint({})"
    offset_center = "(floor({}) + 0.5D)"
    u, v = (
        f"if(lattice = 1, {base_center.format(coord)}, {offset_center.format(coord)})"
        for coord in ("x.at", "y.at")
    )
    cell_columns = to_named_columns(
        cell_x=f"int({u})",
        cell_y=f"int({v})",
        center_x=f"x.low + {u} * x.step",
        center_y=f"y.low + {v} * y.step",
    )
    return (
        df.select(explode_structs(pair_structs))
        .selectExpr(
            "*",
            f"if({squared_distance_sql(base_center)} < {squared_distance_sql(offset_center)}, 1, 2) AS lattice",
        )
        .groupBy("plane", "lattice", *cell_columns)
        .agg(*to_named_columns(row_count="count(*)"))
    )


def count_by_point(df: DataFrame, count_column: str) -> DataFrame:
    """Count rows per feature pair and distinct point, storing the result in ``count_column``."""
    points = (
        named_struct(
            plane=literal(pair_name), x_value=f"double({x})", y_value=f"double({y})"
        )
        for pair_name, (x, y) in FEATURE_PAIRS.items()
    )
    grouped = df.select(explode_structs(points)).groupBy("plane", "x_value", "y_value")
    return grouped.agg(*to_named_columns(**{count_column: "count(*)"}))
