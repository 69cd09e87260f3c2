"""The weather and flu feeds, which share their load logic because both are fetched by entity and time range."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, zeroifnull

from hazeline.functions.weeks import week_key, week_monday
from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.plans import gaps
from hazeline.plans.batches import last_landed, last_released, deduplicate_by_key
from hazeline.settings import Period, Settings
from hazeline.sources import flu, weather
from hazeline.sources.inputs import DataFrameProvider
from hazeline.sources.layout import TableSpec
from hazeline.sources.responses import bad_responses, is_ok_or_empty
from hazeline.sources.warehouse import FLU, WEATHER


class RangeFeed(ABC):
    """Base class for feeds fetched by time range for the entities configured in ``inputs``.

    Attributes:
        name: The feed's name in reports.
        spec: The spec of the feed's raw table.
        entity: The column that identifies a point or region.
        step: The time column bounded by a request's ``chunk_start`` and ``chunk_end``.
        range_length: The column holding the number of steps in a planned range.
        step_days: The number of days per step.
        measures: The raw table's measure columns.
    """

    name: str
    spec: TableSpec
    entity: str
    step: str
    range_length: str
    step_days: int
    measures: tuple[str, ...]

    def __init__(self, inputs: DataFrameProvider):
        self.inputs = inputs

    @abstractmethod
    def entities(self) -> DataFrame:
        """Return the distinct configured entities."""

    @abstractmethod
    def period(self, settings: Settings) -> Period:
        """Return the period the raw table should cover."""

    @abstractmethod
    def gap_ranges(self, stored: DataFrame, settings: Settings) -> DataFrame:
        """Plan the requests needed to backfill the gaps in ``stored``."""

    @abstractmethod
    def classify(self, payloads: DataFrame) -> DataFrame:
        """Label each landed response with its status."""

    @abstractmethod
    def decode(self, payloads: DataFrame) -> DataFrame:
        """Parse the landed responses into typed columns."""

    @abstractmethod
    def candidates(self, decoded: DataFrame) -> DataFrame:
        """Return the decoded rows eligible for loading, which may contain duplicate keys."""

    @abstractmethod
    def precedence(self) -> Column:
        """Return the precedence used to deduplicate candidates."""

    @abstractmethod
    def date_of(self, step: Column) -> Column:
        """Convert a step to the date that represents it."""

    @abstractmethod
    def step_of(self, date_col: Column) -> Column:
        """Convert a date to the step that contains it."""

    def set_aside(self, decoded: DataFrame) -> dict[str, DataFrame]:
        """Return the rejected data, keyed by report name."""
        return {"bad_responses": bad_responses(decoded)}

    def batch(self, decoded: DataFrame) -> DataFrame:
        """Return the highest-precedence candidate for each key."""
        return deduplicate_by_key(
            self.candidates(decoded), self.spec.key, self.precedence()
        )

    def gap_fills(self, decoded: DataFrame, ranges: DataFrame) -> DataFrame:
        """Return the ``batch`` rows within the planned ``ranges``, filtering before deduplication."""
        gap = ranges.select(self.entity, "chunk_start", "chunk_end").toDF(
            "gap_entity", "gap_start", "gap_end"
        )
        in_gap = (col(self.entity) == gap.gap_entity) & col(self.step).between(
            gap.gap_start, gap.gap_end
        )
        return deduplicate_by_key(
            self.candidates(decoded).join(gap, in_gap, "left_semi"),
            self.spec.key,
            self.precedence(),
        )

    def failed_ranges(self, ranges: DataFrame, classified: DataFrame) -> DataFrame:
        """Return the planned ranges not covered by an OK or empty response, with their failed attempt counts."""
        # Aggregate the retries of each request into one row before joining to the ranges.
        requests = (
            classified.groupBy(self.entity, "chunk_start", "chunk_end")
            .agg(count("*"), bool_or(is_ok_or_empty()))
            .toDF("tried_entity", "tried_start", "tried_end", "attempts", "answered")
        )
        covers_range = [
            col(self.entity) == requests.tried_entity,
            col("chunk_start") >= requests.tried_start,
            col("chunk_end") <= requests.tried_end,
        ]
        failed = (
            ranges.join(requests, covers_range, "left")
            .groupBy(self.entity, "chunk_start", "chunk_end")
            .agg(
                zeroifnull(F.sum("attempts")).alias("attempts"),
                count_if("answered").alias("answers"),
            )
            .where(col("answers") == 0)
            .select(
                col(self.entity).alias("entity"),
                self.date_of(col("chunk_start")).alias("range_start"),
                self.date_of(col("chunk_end")).alias("range_end"),
                "attempts",
            )
        )
        return prepend_literal_columns(failed, feed=self.name)

    def summary(self, ranges: DataFrame, loaded: DataFrame) -> DataFrame:
        """Summarize planned and loaded counts per configured entity, plus a total row with a null entity."""
        metrics = ("chunks", "n_missing", "rows_loaded")
        sums = [zeroifnull(F.sum(name)).alias(name) for name in metrics]
        metric_dfs = [
            self.entities(),
            ranges.select(
                self.entity,
                lit(1).alias("chunks"),
                col(self.range_length).alias("n_missing"),
            ),
            loaded.select(self.entity, lit(1).alias("rows_loaded")),
        ]
        per_entity = (
            union_by_name(metric_dfs)
            .groupBy(col(self.entity).alias("entity"))
            .agg(*sums)
        )
        with_total = prepend_literal_columns(
            union_by_name([per_entity, per_entity.agg(*sums)]), feed=self.name
        )
        return with_total.withColumn(
            "still_missing", col("n_missing") - col("rows_loaded")
        )


class WeatherFeed(RangeFeed):
    """Daily temperatures for the points in ``weather_points``."""

    name = "weather"
    spec = WEATHER
    entity = "point_id"
    step = "date"
    range_length = "n_days"
    step_days = 1
    measures = ("temp_min", "temp_max", "temp_mean")

    classify = staticmethod(weather.classify)
    decode = staticmethod(weather.decode)
    precedence = staticmethod(last_landed)

    def entities(self) -> DataFrame:
        return self.inputs["weather_points"].select("point_id").distinct()

    def period(self, settings: Settings) -> Period:
        return settings.days()

    def gap_ranges(self, stored: DataFrame, settings: Settings) -> DataFrame:
        return gaps.weather_gap_ranges(
            self.inputs["weather_points"], stored, settings.days()
        )

    def candidates(self, decoded: DataFrame) -> DataFrame:
        return weather.extract_point_days(decoded, self.inputs["weather_points"])

    def date_of(self, step: Column) -> Column:
        return step

    def step_of(self, date_col: Column) -> Column:
        return date_col


class FluFeed(RangeFeed):
    """Weekly flu metrics for the regions in ``flu_regions``."""

    name = "flu"
    spec = FLU
    entity = "region"
    step = "epiweek"
    range_length = "n_weeks"
    step_days = 7
    measures = ("wili", "ili", "num_ili", "num_patients")

    classify = staticmethod(flu.classify)
    decode = staticmethod(flu.decode)
    candidates = staticmethod(flu.valid_records)
    precedence = staticmethod(last_released)
    date_of = staticmethod(week_monday)
    step_of = staticmethod(week_key)

    def entities(self) -> DataFrame:
        return flu.listed_regions(self.inputs["flu_regions"])

    def period(self, settings: Settings) -> Period:
        return settings.weeks()

    def gap_ranges(self, stored: DataFrame, settings: Settings) -> DataFrame:
        return gaps.plan_flu_gap_requests(
            self.inputs["flu_regions"],
            stored,
            settings.weeks(),
            settings.weeks_per_chunk,
        )

    def set_aside(self, decoded: DataFrame) -> dict[str, DataFrame]:
        return super().set_aside(decoded) | {
            "rejected_records": flu.rejected_records(decoded)
        }
