"""History, final status and activity figures for each center and test.

All series share the same axes so that their figures are comparable. Marks at the same pixel
coordinates are deduplicated; the legend shows the counts before deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.figures.axes import TimeAxis
from slottrace.figures.svg import SERIES_COLORS, Canvas, scale_to_pixel
from slottrace.functions.times import utc_now
from slottrace.operators.spells import FEATURE_SERIES, build_feature_series
from slottrace.operators.timeline import axis_bounds
from slottrace.schemas import SERIES_KEY

_MAX_SLUG_LENGTH = 60


@dataclass(frozen=True)
class Figure:
    """A figure that plots the two series of one ``feature`` as layers 0 and 1.

    ``shapes`` holds an SVG path template per layer, formatted with x and the y coordinates of
    ``first_grab`` and ``last_grab``. With ``in_lanes``, each layer uses a fixed y instead. Marks
    snap to columns ``column_width`` pixels wide.
    """

    feature: str
    title: str
    canvas: Canvas
    shapes: tuple[str, str]
    in_lanes: bool = False
    column_width: int = 1

    def file_path(self) -> Column:
        """Build the file name. A hash disambiguates labels that differ only in case or spacing."""
        slug = F.left(
            F.regexp_replace("test", "[^A-Za-z0-9]+", "-"), F.lit(_MAX_SLUG_LENGTH)
        )
        template = f"center-%d-%s-%016x-{self.title.lower().replace(' ', '-')}.svg"
        return F.format_string(template, "id", slug, F.xxhash64("test")).alias(
            "file_path"
        )

    def frames(
        self, manifest: DataFrame, x_axis: TimeAxis, y_axis: TimeAxis
    ) -> DataFrame:
        """Render fragments 0, 2 and 4 of each file: the markup around the two layers' path data."""
        title = F.format_string(f'{self.title} of center %d, test "%s"', "id", "test")
        y_label = "" if self.in_lanes else "Time of visit (London)"
        header = self.canvas.opening(title, F.lit("Appointment time (London)"), y_label)
        grid = (
            manifest.sparkSession.range(1, numPartitions=1)
            .select(self._grid(x_axis, y_axis))
            .scalar()
        )
        legend = (
            self.canvas.legend_entry(layer, label, F.col("counts")[layer])
            for layer, label in enumerate(self._labels())
        )
        first_path, second_path = (
            f'<path class="marks {color}" d="' for color in SERIES_COLORS
        )
        fragments = F.array(
            F.concat(header, grid, *legend, F.lit(first_path)),
            F.lit(f'"/>\n{second_path}'),
            F.lit('"/>\n</svg>\n'),
        )
        return (
            manifest.where(F.col("feature") == self.feature)
            .withColumn("texts", fragments)
            .select("file_path", F.posexplode("texts").alias("position", "text"))
            .withColumn("position", 2 * F.col("position"))
        )

    def marks(self, points: DataFrame, x_axis: TimeAxis, y_axis: TimeAxis) -> DataFrame:
        """Render fragments 1 and 3 of each file: the path data of the two layers."""
        layer = (F.col("series") == FEATURE_SERIES[self.feature][1]).cast("int")
        snapped_x = (
            F.floor(x_axis.place("appointment") / self.column_width) * self.column_width
        )
        y_coords = (
            [self._lane(layer)]
            if self.in_lanes
            else map(y_axis.place, ["first_grab", "last_grab"])
        )
        path_data = F.printf(F.lit(list(self.shapes))[layer], snapped_x, *y_coords)
        return (
            points.where(F.col("feature") == self.feature)
            .select(
                *SERIES_KEY, (2 * layer + 1).alias("position"), path_data.alias("text")
            )
            .distinct()
            .select(self.file_path(), "position", "text")
        )

    def _labels(self) -> list[str]:
        return [name.rpartition("_")[2] for name in FEATURE_SERIES[self.feature]]

    def _lane(self, layer: Column) -> Column:
        return scale_to_pixel((layer + 1) / 3, self.canvas.bottom, self.canvas.top)

    def _grid(self, x_axis: TimeAxis, y_axis: TimeAxis) -> Column:
        lane_ticks = (
            self.canvas.y_tick(self._lane(F.lit(layer)), F.lit(label))
            for layer, label in enumerate(self._labels())
        )
        y_ticks = (
            F.concat(*lane_ticks) if self.in_lanes else y_axis.ticks(self.canvas.y_tick)
        )
        return F.concat(x_axis.ticks(self.canvas.x_tick), y_ticks)


# Draw each status's intervals in its own half of the column so that they do not overlap.
_LEFT_LINE = "M%d %dm1 0V%d"
_RIGHT_LINE = "M%d %dm3 0V%d"
_DASH = "M%d %dm0 -8v16"
_CROSS = "M%d %dm-4 -4l8 8m0 -8l-8 8"
_PLUS = "M%d %dm-5 0h10m-5 -5v10"

FIGURES = [
    Figure(
        "history",
        "Booking history",
        Canvas(),
        (_LEFT_LINE, _RIGHT_LINE),
        column_width=4,
    ),
    Figure(
        "final_status",
        "Final status",
        Canvas(height=300),
        (_DASH, _DASH),
        in_lanes=True,
    ),
    Figure("activity", "Booking activity", Canvas(), (_CROSS, _PLUS)),
]


def build_figure_manifest(series: DataFrame, extents: DataFrame) -> DataFrame:
    """Return one row per series and ``feature`` with its ``file_path`` and per-layer ``counts``."""

    def sum_row_counts(series_name: str) -> Column:
        return F.sum(
            F.when(F.col("series") == series_name, F.col("row_count")).otherwise(0)
        )

    def build_entry(figure: Figure) -> Column:
        counts = F.array(*map(sum_row_counts, FEATURE_SERIES[figure.feature])).alias(
            "counts"
        )
        return F.struct(
            F.lit(figure.feature).alias("feature"), figure.file_path(), counts
        )

    return (
        series.join(extents, SERIES_KEY, "left")
        .groupBy(*SERIES_KEY)
        .agg(F.array(*map(build_entry, FIGURES)).alias("figures"))
        .select(*SERIES_KEY, F.inline("figures"))
    )


def render_figure_fragments(slot_spells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Render the figures in ``manifest`` as fragments: ``file_path``, ``position`` and ``text``."""
    visits = slot_spells.selectExpr(
        "appointment", "explode(array(first_grab, last_grab)) AS grab"
    )
    bounds = visits.select(*axis_bounds("appointment"), *axis_bounds("grab")).first()
    if bounds[0] is None:
        bounds = (utc_now() - timedelta(days=1), utc_now()) * 2
    points = build_feature_series(slot_spells)
    fragments = []
    for figure in FIGURES:
        x_axis = TimeAxis(*bounds[:2], figure.canvas.left, figure.canvas.right)
        y_axis = TimeAxis(*bounds[2:], figure.canvas.bottom, figure.canvas.top)
        fragments += [
            figure.frames(manifest, x_axis, y_axis),
            figure.marks(points, x_axis, y_axis),
        ]
    return reduce(DataFrame.unionByName, fragments)
