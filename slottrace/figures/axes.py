"""Time axes for SVG figures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from slottrace.figures.svg import scale_to_pixel
from slottrace.functions.columns import let
from slottrace.functions.times import minutes_between, time_literal, to_local
from slottrace.operators.timeline import tick_label, tick_times

_MAX_TICKS = 14


@dataclass(frozen=True)
class TimeAxis:
    """An axis mapping local times ``low`` to ``high`` onto pixels ``start`` to ``end``."""

    low: datetime
    high: datetime
    start: int
    end: int

    def place(self, utc_col: str) -> Column:
        """Return the pixel coordinate of the UTC timestamp in ``utc_col``."""
        return self._place_wall_time(to_local(utc_col))

    def ticks(self, render: Callable[[Column, Column], Column]) -> Column:
        """Return markup for as many ticks as fit, applying ``render(pixel, label)`` to each."""
        days = (self.high - self.low).days
        freq = "H" if days < 2 else "D" if days < 45 else "W"
        low = time_literal(self.low)
        high = time_literal(self.high)

        def is_candidate(tick: Column) -> Column:
            return tick.between(low, high) & (F.lit(days < 7) | (F.hour(tick) == 0))

        def downsample(ticks: Column) -> Column:
            step = F.ceil(F.size(ticks) / _MAX_TICKS)
            return F.filter(ticks, lambda _, index: index % step == 0)

        def render_tick(tick: Column) -> Column:
            return render(self._place_wall_time(tick), tick_label(tick, F.lit(freq)))

        candidates = F.filter(
            F.array_distinct(tick_times(low, high, freq)), is_candidate
        )
        return F.array_join(F.transform(let(candidates, downsample), render_tick), "")

    def _place_wall_time(self, local_time: Column) -> Column:
        span_minutes = (self.high - self.low) / timedelta(minutes=1)
        return scale_to_pixel(
            minutes_between(time_literal(self.low), local_time) / span_minutes,
            self.start,
            self.end,
        )
