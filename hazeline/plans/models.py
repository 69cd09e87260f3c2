"""Silver and gold model definitions.

Each model is a Spark SQL template with ``{placeholders}`` for its inputs, because catalog views must be defined
in SQL. The templates are shared by ``Models``, which returns DataFrames, and the job that publishes the views.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.text import title_case_sql
from hazeline.settings import Settings
from hazeline.sources.inputs import DataFrameProvider

SILVER, GOLD = "silver", "gold"
VIEW, TABLE = "view", "table"


@dataclass(frozen=True)
class Model:
    """A named query over raw tables and upstream models."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    sql: str
    materialization: str = VIEW


def week_key_sql(date_expr: str) -> str:
    """Return the SQL expression for a date's ISO week key (YYYYWW).

    The year is cast to bigint rather than the whole sum. Spark would unwrap an outer cast in a filter on the
    key, and would then be unable to propagate that filter to the other side of a join on the key.
    """
    return f"(bigint(extract(YEAROFWEEK FROM {date_expr})) * 100 + weekofyear({date_expr}))"


_WEEK_KEY_SQL = week_key_sql("date")

# Default for {reading_date} when no partition column provides it. Spark pushes filters on a cast down to Parquet
# statistics, so queries for a few dates can skip the other files. However, the cast only returns the UTC date if
# the model was built in a UTC session.
UTC_DATE_SQL = """CASE WHEN {session_zone} IN ('UTC', 'Etc/UTC') THEN date(datetime_utc)
                   ELSE date_from_unix_date(int(floor(unix_seconds(datetime_utc) / 86400))) END"""


def _title_case_template(sql_expr: str) -> str:
    return title_case_sql(sql_expr).replace("{", "{{").replace("}", "}}")


# Every temperature is averaged across weather points, so temp_max is a mean of maxima.
_WEATHER_DAILY_SQL = """
SELECT date, lower({region_label}) AS region,
       avg(temp_mean) AS temp_mean, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min
FROM {weather_raw}
WHERE lower(region_label) = lower({region_label})
GROUP BY date
"""

# Averages over (point, date) rows. This differs from averaging daily means when some days have fewer points.
_WEATHER_WEEKLY_SQL = f"""
SELECT lower(region_label) AS region, {_WEEK_KEY_SQL} AS epiweek,
       avg(temp_mean) AS temp_mean_epiwk, avg(temp_max) AS temp_max_epiwk, avg(temp_min) AS temp_min_epiwk
FROM {{weather_raw}}
GROUP BY ALL
"""

# Use a semi join: Spark would propagate an IN predicate to the gold model's weather side, below its aggregation.
_FLU_REGION_SEMI_SQL = """
SELECT region, epiweek, week_start, wili, ili, num_ili, num_patients, release_date,
       source_url, chunk_start, chunk_end, inserted_at
FROM {flu_raw} AS flu
LEFT SEMI JOIN (SELECT DISTINCT lower(trim(region)) AS code FROM {flu_regions} WHERE trim(region) != '') AS listed
  ON listed.code = lower(flu.region)
"""

# The first and last weeks are clipped to the calendar's date range.
_WEEK_DIMENSION_SQL = f"""
SELECT {_WEEK_KEY_SQL} AS epiweek, min(date) AS start_date, max(date) AS end_date
FROM explode(sequence(date_sub(date({{today}}), 7 * int({{calendar_weeks}})), date({{today}}))) AS days(date)
GROUP BY ALL
"""

_PM25_MEASUREMENTS_SQL = f"""
SELECT sensor_id, location_id, {_title_case_template("location_name")} AS location_name, latitude, longitude,
       value AS pm25_value, unit, datetime_utc, {{reading_date}} AS measurement_date
FROM {{pm25_raw}}
WHERE datetime_utc IS NOT NULL
"""

# Reads the raw table so that names are title-cased once per site-day rather than once per reading.
# min() keeps the result deterministic when a day's readings have conflicting attributes.
_PM25_DAILY_SQL = f"""
SELECT {{reading_date}} AS measurement_date, location_id, {_title_case_template("min(location_name)")} AS location_name,
       min(latitude) AS latitude, min(longitude) AS longitude,
       avg(value) AS pm25_avg, max(value) AS pm25_max, min(value) AS pm25_min, min(unit) AS unit
FROM {{pm25_raw}}
WHERE datetime_utc IS NOT NULL
GROUP BY ALL
"""

# Silver matches configured regions case-insensitively; gold keeps only rows with the lowercase spelling.
_FLU_WEATHER_SQL = """
SELECT region, epiweek, week_start, wili, ili, num_ili, num_patients, release_date,
       temp_mean_epiwk, temp_max_epiwk, temp_min_epiwk
FROM {flu_region_semi} AS flu
LEFT JOIN {weather_weekly} AS weather USING (region, epiweek)
WHERE region = lower(region)
"""

# The weather side has one row per calendar day regardless of data volume, so it is safe to broadcast.
_PM25_WEATHER_SQL = """
SELECT /*+ BROADCAST(weather) */ air.*, weather.temp_mean, weather.temp_max, weather.temp_min
FROM {pm25_daily} AS air
LEFT JOIN {weather_daily} AS weather ON weather.date = air.measurement_date
"""

# Silver models depend only on raw tables; gold models depend on silver models.
MODELS = {
    model.name: model
    for model in (
        Model("weather_daily", SILVER, ("weather_raw",), _WEATHER_DAILY_SQL),
        Model("weather_weekly", SILVER, ("weather_raw",), _WEATHER_WEEKLY_SQL),
        Model(
            "flu_region_semi", SILVER, ("flu_raw", "flu_regions"), _FLU_REGION_SEMI_SQL
        ),
        Model("week_dimension", SILVER, (), _WEEK_DIMENSION_SQL, TABLE),
        Model("pm25_measurements", SILVER, ("pm25_raw",), _PM25_MEASUREMENTS_SQL),
        Model("pm25_daily", SILVER, ("pm25_raw",), _PM25_DAILY_SQL),
        Model(
            "flu_weather", GOLD, ("flu_region_semi", "weather_weekly"), _FLU_WEATHER_SQL
        ),
        Model("pm25_weather", GOLD, ("pm25_daily", "weather_daily"), _PM25_WEATHER_SQL),
    )
}


def parameters(spark: SparkSession, settings: Settings) -> dict[str, str]:
    """Return the models' template parameters, which are substituted into the SQL as string literals."""
    return {
        "region_label": settings.region_label,
        "session_zone": spark.conf.get("spark.sql.session.timeZone"),
        "today": settings.today.isoformat(),
        "calendar_weeks": str(settings.calendar_weeks),
    }


@dataclass(frozen=True)
class Models:
    """Builds model DataFrames from raw tables by name, e.g. ``Models(spark, raw, settings)["flu_weather"]``.

    A model and its upstream dependencies form a single lazy plan. Other names are looked up in ``raw``.
    """

    spark: SparkSession
    raw: DataFrameProvider
    settings: Settings

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self.raw[name]
        model = MODELS[name]
        inputs = {source: self[source] for source in model.inputs}
        sql = model.sql.replace("{reading_date}", UTC_DATE_SQL)
        return self.spark.sql(sql, **inputs, **parameters(self.spark, self.settings))
