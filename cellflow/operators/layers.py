"""Map layers: one row per marker, ready to be drawn over the city base map.

Every layer has the columns ``id, lat, lon, x_px, y_px, value, size, color,
alpha``. Pixel positions come from the fixed map frame (see
``cellflow.functions.geo.map_xy``). A radio filter only hides markers: it is
applied last, after attachment and after the busiest cell has set the scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow import params
from cellflow.functions.geo import map_xy
from cellflow.session import work_dir

LAYER_COLUMNS = ["id", "lat", "lon", "x_px", "y_px", "value", "size", "color", "alpha"]


def cell_map_coordinates(cells: DataFrame) -> DataFrame:
    """Distance, bearing and pixel position of every cell row from the map origin."""
    xy = map_xy(F.col("lat"), F.col("lon"))
    return cells.select("cell_seq", "cell_id", *[v.alias(k) for k, v in xy.items()])


def color_by(values: dict[str, str], key: Column) -> Column:
    """Colour looked up from a fixed table; null for a key not in it."""
    out = F.lit(None).cast("string")
    for k, v in reversed(list(values.items())):
        out = F.when(key == k, F.lit(v)).otherwise(out)
    return out


def filter_radio(df: DataFrame, radio: str | None, col: str = "radio") -> DataFrame:
    """Rows of one radio standard by exact match; no radio keeps all."""
    radio = params.normalize_radio(radio)
    return df if radio is None else df.where(F.col(col) == radio)


def _layer(df: DataFrame, value: Column, size: Column, color: Column, alpha: float,
           extra: tuple[str, ...] = ()) -> DataFrame:
    xy = map_xy(F.col("lat"), F.col("lon"))
    return df.select(F.col("id"), "lat", "lon", xy["x_px"].alias("x_px"),
                     xy["y_px"].alias("y_px"), value.cast("double").alias("value"),
                     size.cast("double").alias("size"), color.alias("color"),
                     F.lit(float(alpha)).alias("alpha"), *extra)


def cells_layer(cells: DataFrame, radio: str | None = None) -> DataFrame:
    """Every cell row sized by range: red at 0.5 with no radio, else the radio's colour."""
    radio = params.normalize_radio(radio)
    df = filter_radio(cells, radio).withColumn("id", F.col("cell_id"))
    if radio is None:
        return _layer(df, F.col("range_m"), F.col("range_m") / 200.0, F.lit("red"), 0.5)
    return _layer(df, F.col("range_m"), F.col("range_m") * 67.1 / 95000,
                  color_by(params.RADIO_COLORS, F.col("radio")), 0.2)


def handover_ranges_layer(left: DataFrame, radio: str | None = None,
                          extra: tuple[str, ...] = ()) -> DataFrame:
    """Ranges of the cells left by handover: dim grey, range / 200."""
    df = filter_radio(left, radio).withColumn("id", F.col("cell_id"))
    return _layer(df, F.col("range_m"), F.col("range_m") / 200.0, F.lit("dimgray"), 0.5, extra)


def size_relative(total: Column, max_total: Column) -> Column:
    """Whole-number size 0 to 10 against the busiest cell: floor(10 total / max)."""
    return F.floor(total * 10 / max_total)


def size_linear(total: Column) -> Column:
    return total / 10.0 + 1


def totals_layer(totals: DataFrame, first_positions: DataFrame, dataset: str,
                 radio: str | None = None, size: str = "relative",
                 scope: tuple[str, ...] = ()) -> DataFrame:
    """Cells sized by a total (users or handovers), coloured by dataset.

    ``totals`` has ``cell_id, total`` and the ``scope`` columns (such as hour)
    that each hold one separate layer; the busiest cell is taken within each
    scope over all radios, and only then is the radio filter applied.
    """
    params.check_dataset(dataset)
    if size == "relative":
        # One row per cell and scope; checkpointed, so that looking up the
        # largest does not work the totals out again.
        work_dir(totals.sparkSession)
        totals = totals.checkpoint()
        if scope:
            peak = totals.groupBy(*scope).agg(F.max("total").alias("max_total"))
            scaled = totals.join(F.broadcast(peak), list(scope))
        else:
            scaled = totals.withColumn("max_total", totals.select(F.max("total")).scalar())
        sized = scaled.withColumn("size", size_relative(F.col("total"), F.col("max_total")))
    elif size == "linear":
        sized = totals.withColumn("size", size_linear(F.col("total")))
    else:
        raise ValueError(f"size must be 'relative' or 'linear', got {size!r}")
    placed = sized.join(first_positions.select("cell_id", "lat", "lon", "radio"), "cell_id")
    placed = filter_radio(placed, radio).withColumn("id", F.col("cell_id"))
    return _layer(placed, F.col("total"), F.col("size"),
                  F.lit(params.DATASET_COLORS[dataset]), 0.5, scope)


def positions_layer(samples: DataFrame, dataset: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every sample as a size-2 marker in the dataset's colour."""
    params.check_dataset(dataset)
    df = samples.withColumn("id", F.col("entity_id"))
    return _layer(df, F.lit(1.0), F.lit(2.0), F.lit(params.DATASET_COLORS[dataset]), 0.5, extra)
