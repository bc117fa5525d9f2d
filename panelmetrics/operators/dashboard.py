"""The figures of all dashboard pages in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmetrics.operators import views

# Columns that tell the rows of a view apart; the other views have one row.
VIEW_KEYS = {
    "top_states_latest": ("state_name",),
    "top_counties_latest": ("county_fips",),
    "trailing_30_days": ("metric_date",),
    "metric_table_summary": ("table_name",),
    "national_series": ("metric_date",),
    "state_series_default_top10": ("metric_date", "state_name"),
    "selection_ranking": ("state_name",),
    "county_hotspots": ("county_fips",),
    "hotspots_by_state": ("state_name",),
    "trend_distribution": ("trend_direction",),
}


def dashboard_views(metrics: dict[str, DataFrame], start, end, hotspots: int = 20) -> dict[str, DataFrame]:
    """Every dashboard view by name, from the three metric tables."""
    national, states, counties = (metrics[t] for t in ("daily_national_metrics", "state_metrics", "county_metrics"))
    series, selection = views.national_series(national, start, end), views.state_series(states, start, end)
    spots = views.county_hotspots(counties, n=hotspots)
    return {
        "date_bounds": views.date_bounds(national),
        "overview_kpis": views.overview_kpis(national, start, end),
        "states_in_range": views.states_in_range(states, start, end),
        "counties_in_range": views.counties_in_range(counties, start, end),
        "top_states_latest": views.top_states_latest(states),
        "top_counties_latest": views.top_counties_latest(counties),
        "trailing_30_days": views.trailing_days(national, 30),
        "metric_table_summary": views.table_summary(metrics).drop("description"),
        "national_series": series,
        "national_kpis": views.national_kpis(series),
        "state_series_default_top10": selection,
        "selection_ranking": views.selection_ranking(selection),
        "cfr_distribution": views.cfr_distribution(selection),
        "county_hotspots": spots,
        "hotspot_summary": views.hotspot_summary(spots),
        "hotspots_by_state": views.hotspots_by_state(spots),
        "trend_distribution": views.trend_distribution(spots),
    }


def as_measures(view: DataFrame, name: str, key: tuple[str, ...] = ()) -> DataFrame:
    """A view's cells as rows: ``view_name``, ``item`` (the row's key values
    joined by '|', or 'all'), ``measure`` (the column), and the cell as
    ``number`` or, for texts and dates, as ``label``."""
    cells = []
    for field in view.schema:
        if field.name not in key:
            worded = isinstance(field.dataType, (T.StringType, T.DateType))
            number = F.lit(None) if worded else F.col(field.name)
            label = F.col(field.name) if worded else F.lit(None)
            cells.append(F.struct(F.lit(field.name).alias("measure"), number.cast("double").alias("number"), label.cast("string").alias("label")))
    item = F.concat_ws("|", *(F.col(k).cast("string") for k in key)) if key else F.lit("all")
    return view.select(F.lit(name).alias("view_name"), item.alias("item"), F.explode(F.array(*cells)).alias("cell")).select("view_name", "item", "cell.*")


def dashboard_figures(metrics: dict[str, DataFrame], start, end, hotspots: int = 20) -> DataFrame:
    """All views of the dashboard, one row per cell."""
    found = dashboard_views(metrics, start, end, hotspots)
    return reduce(DataFrame.unionByName, (as_measures(view, name, VIEW_KEYS.get(name, ())) for name, view in found.items()))
