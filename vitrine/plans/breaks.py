"""Dates from which revenue grew or fell at a lastingly different pace."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.facts import delivered_lines
from vitrine.sources.store import Store

WEEKS_A_YEAR = 365.25 / 7


def _turns(least_weeks: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_weeks(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week")
        time = (pd.to_datetime(weeks["week"]) - pd.Timestamp(weeks["week"].iloc[0])).dt.days.to_numpy() / 7
        level = np.log(weeks["revenue"].astype(float).to_numpy())
        season = [wave(2 * np.pi * k * time / WEEKS_A_YEAR) for k in (1, 2) for wave in (np.sin, np.cos)]

        def fit(turns: list[float]) -> tuple[float, np.ndarray]:
            lines = np.column_stack([*(np.maximum(0, time - x) for x in turns), time, np.ones_like(time), *season])
            slopes = np.linalg.lstsq(lines, level, rcond=None)[0]
            return float(((level - lines @ slopes) ** 2).sum()) + 1e-12, slopes

        turns: list[float] = []
        error = fit(turns)[0]
        while True:
            ends = [time[0], time[-1], *turns]
            options = [x for x in time if min(abs(x - end) for end in ends) >= least_weeks]
            tried = min(((fit([*turns, x])[0], x) for x in options), default=(error, 0.0))
            # A turn has to explain more than its slope, its date and the choice among all dates would by chance.
            if len(time) * np.log(error / tried[0]) <= 4 * np.log(len(time)):
                break
            error = tried[0]
            turns.append(tried[1])
        turns.sort()
        slopes = fit(turns)[1]
        paces = 100 * np.expm1(WEEKS_A_YEAR * (slopes[len(turns)] + np.concatenate([[0], np.cumsum(slopes[: len(turns)])])))
        first = pd.Timestamp(weeks["week"].iloc[0])
        return pd.DataFrame({
            "from_week": pd.Series([(first + pd.Timedelta(weeks=int(round(x)))).date() for x in turns], dtype="object"),
            "yearly_growth_before_pct": paces[:-1],
            "yearly_growth_after_pct": paces[1:],
        })

    return of_weeks


def revenue_breaks(store: Store, least_weeks: int = 13) -> DataFrame:
    """Weeks (by their Monday) in which the pace of delivered revenue changes for at least ``least_weeks`` weeks.

    Weekly revenue, on a logarithmic scale, is described by a line that may turn,
    plus waves of a year and half a year. Turns are added one by one, the best
    first, until another one would explain no more than chance. Returns from_week
    and the yearly growth before and after it, apart from the season; a steady
    series has no row. Weeks that aren't complete, or have no revenue, are left
    out.
    """
    week = F.trunc("order_date", "week")
    lines = delivered_lines(store)
    first, last = (lines.agg(f("order_date")).scalar() for f in (F.min, F.max))
    weeks = lines.groupBy(week.alias("week")).agg(F.sum("amount").alias("revenue")).where("revenue > 0")
    whole = weeks.where((F.col("week") >= first) & (F.date_add("week", 6) <= last))
    # One row for each week of the shop's life, so a single task fits them all.
    return whole.groupBy().applyInPandas(_turns(least_weeks), "from_week date, yearly_growth_before_pct double, yearly_growth_after_pct double")
