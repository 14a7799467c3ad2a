"""SVG canvas and helpers shared by all figures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two series colors are colorblind-safe in both light and dark mode.
_STYLE = """<style>
svg { font: 13px system-ui, sans-serif }
text { fill: #52514e }
.page { fill: #fcfcfb }
.title { fill: #0b0b0b; font-size: 18px }
.grid { stroke: #e1e0d9 }
.first { color: #2a78d6 }
.second { color: #eb6834 }
.marks { fill: none; stroke: currentColor; stroke-width: 2; stroke-linecap: square }
.filled { fill: currentColor }
@media (prefers-color-scheme: dark) {
  text { fill: #c3c2b7 }
  .page { fill: #1a1a19 }
  .title { fill: #ffffff }
  .grid { stroke: #2c2c2a }
  .first { color: #3987e5 }
  .second { color: #d95926 }
}
</style>"""

SERIES_COLORS = ("first", "second")

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


@dataclass(frozen=True)
class Canvas:
    """Figure dimensions and plot area bounds, in pixels."""

    width: int = 1600
    height: int = 800
    left: int = 130
    top: int = 80

    @property
    def right(self) -> int:
        """The right edge of the plot area."""
        return self.width - 50

    @property
    def bottom(self) -> int:
        """The bottom edge of the plot area."""
        return self.height - 70

    def opening(self, title: Column, x_label: Column, y_label: str) -> Column:
        """Render the opening SVG tag, background, title and axis labels."""
        center_y = (self.top + self.bottom) // 2
        center_x = (self.left + self.right) // 2
        template = (
            f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {self.width} {self.height}">\n'
            f"<title>%1$s</title>\n{_STYLE}\n"
            f'<rect class="page" width="{self.width}" height="{self.height}"/>\n'
            f'<text class="title" x="{self.left}" y="32">%1$s</text>\n'
            f'<text x="{center_x}" y="{self.height - 18}" text-anchor="middle">%2$s</text>\n'
            f'<text transform="translate(24 {center_y}) rotate(-90)" text-anchor="middle">'
            f"{y_label}</text>\n"
        )
        return F.format_string(template, escape_xml(title), escape_xml(x_label))

    def legend_entry(self, index: int, label: str, count: Column) -> Column:
        """Render the color swatch, label and count for the series at ``index``."""
        left = self.left + 190 * index
        color = SERIES_COLORS[index]
        template = (
            f'<rect class="filled {color}" x="{left}" y="49" width="12" height="12" rx="2"/>'
            f'<text x="{left + 18}" y="60">{label} (%,d)</text>\n'
        )
        return F.format_string(template, count)

    def x_tick(self, x: Column, label: Column) -> Column:
        """Render a vertical grid line and its label."""
        template = (
            f'<path class="grid" d="M%1$d {self.top}V{self.bottom + 5}"/>'
            f'<text x="%1$d" y="{self.bottom + 22}" text-anchor="middle">%2$s</text>\n'
        )
        return F.format_string(template, x, label)

    def y_tick(self, y: Column, label: Column) -> Column:
        """Render a horizontal grid line and its label."""
        template = (
            f'<path class="grid" d="M{self.left - 5} %1$dH{self.right}"/>'
            f'<text x="{self.left - 10}" y="%1$d" dy="4" text-anchor="end">%2$s</text>\n'
        )
        return F.format_string(template, y, label)


def scale_to_pixel(fraction: Column, start: int, end: int) -> Column:
    """Interpolate from ``start`` to ``end`` by ``fraction``, rounding to the nearest pixel."""
    return F.floor(fraction * (end - start) + (start + 0.5))


def escape_xml(text: Column) -> Column:
    """Escape ``text`` for use in an XML element, replacing control characters with spaces."""
    for character, entity in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, r"\p{Cntrl}", " ")
