"""Render histogram tables as bar charts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slottrace.figures.svg import Canvas, scale_to_pixel
from slottrace.functions.text import thousands_label

CANVAS = Canvas(1200, 480, left=90, top=60)

_X_TICKS, _Y_TICKS = 10, 4
_BAR_GAP = 2


def render_histogram_fragments(
    bins: DataFrame, count_col: str, x_labels: Mapping[str, str]
) -> DataFrame:
    """Render SVG fragments per ``histogram`` in ``bins``; ``x_labels`` maps each to its label."""
    window = Window.partitionBy("histogram")
    y_step = _round_up_step(F.max(count_col).over(window) / _Y_TICKS)
    scaled = bins.withColumns({"bins": F.max("bin").over(window), "y_step": y_step})

    def scale_x(edge: Column) -> Column:
        return scale_to_pixel(edge / F.col("bins"), CANVAS.left, CANVAS.right)

    def scale_y(value: Column) -> Column:
        return scale_to_pixel(
            value / (F.col("y_step") * _Y_TICKS), CANVAS.bottom, CANVAS.top
        )

    bin_number = F.col("bin")
    bar_top = scale_y(F.col(count_col))
    y_label = count_col.replace("_", " ")
    x_label = F.map_from_arrays(F.lit(list(x_labels)), F.lit(list(x_labels.values())))[
        F.col("histogram")
    ]
    y_ticks = (F.col("y_step") * index for index in range(_Y_TICKS + 1))
    header = F.concat(
        CANVAS.opening(
            F.concat(x_label, F.lit(f": distribution over {y_label}")), x_label, y_label
        ),
        *(CANVAS.y_tick(scale_y(tick), tick) for tick in y_ticks),
        CANVAS.x_tick(scale_x(F.lit(0)), _format_edge_label("lower_edge")),
    )
    has_tick = bin_number % F.ceil(F.col("bins") / _X_TICKS) == 0
    bar = F.format_string(
        '<rect class="filled first" x="%d" y="%d" width="%d" height="%d">'
        "<title>%s to %s: %d</title></rect>\n",
        scale_x(bin_number - 1) + _BAR_GAP // 2,
        bar_top,
        scale_x(bin_number) - scale_x(bin_number - 1) - _BAR_GAP,
        CANVAS.bottom - bar_top,
        _format_number("lower_edge"),
        _format_number("upper_edge"),
        count_col,
    )
    text = F.concat_ws(
        "",
        F.when(bin_number == 1, header),
        F.when(
            has_tick,
            CANVAS.x_tick(scale_x(bin_number), _format_edge_label("upper_edge")),
        ),
        F.when(F.col(count_col) > 0, bar),
        F.when(bin_number == F.col("bins"), "</svg>\n"),
    )
    file_path = F.format_string("histogram-%s.svg", "histogram")
    return scaled.select(
        file_path.alias("file_path"), bin_number.alias("position"), text.alias("text")
    )


def _round_up_step(min_step: Column) -> Column:
    """Round ``min_step`` up to a positive integer with one significant digit."""
    min_step = F.greatest(min_step, F.lit(1.0))
    magnitude = F.pow(10, F.floor(F.log10(min_step))).cast("long")
    return F.ceil(min_step / magnitude) * magnitude


def _format_number(edge_col: str) -> Column:
    return F.expr(f"format_number({edge_col}, '#,##0.##')")


def _format_edge_label(edge_col: str) -> Column:
    return F.when(F.col(edge_col) >= 1000, thousands_label(F.col(edge_col))).otherwise(
        _format_number(edge_col)
    )
