"""Registry of streaming queries, connecting each target table to its inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql.streaming import StreamingQuery

from hazeline.plans.feeds import FluFeed, WeatherFeed
from hazeline.plans.models import Models
from hazeline.plans.quality import union_response_statuses
from hazeline.settings import Settings
from hazeline.sources.inputs import Inputs
from hazeline.sources.warehouse import FLU, PM25, WEATHER
from hazeline.streaming import aggregates, outages, upserts
from hazeline.streaming.runner import StreamRunner


def _start_weather_stream(
    inputs: Inputs, runner: StreamRunner, _: Settings
) -> StreamingQuery:
    return upserts.upsert_responses(
        WeatherFeed(inputs), inputs.stream("weather_payloads"), runner
    )


def _start_flu_stream(
    inputs: Inputs, runner: StreamRunner, _: Settings
) -> StreamingQuery:
    return upserts.upsert_responses(
        FluFeed(inputs), inputs.stream("flu_payloads"), runner
    )


def _start_pm25_stream(
    inputs: Inputs, runner: StreamRunner, _: Settings
) -> StreamingQuery:
    return upserts.upsert_staged(inputs.stream("pm25_staging"), runner)


def _start_pm25_weather_stream(
    inputs: Inputs, runner: StreamRunner, settings: Settings
) -> StreamingQuery:
    weather_daily_df = Models(inputs.spark, inputs, settings)["weather_daily"]
    return aggregates.track_pm25_weather(
        inputs.stream("pm25_raw"), weather_daily_df, runner
    )


def _start_current_conditions_stream(
    inputs: Inputs, runner: StreamRunner, settings: Settings
) -> StreamingQuery:
    return aggregates.track_current_conditions(
        inputs.stream("pm25_raw"), runner, settings.sensor_buckets
    )


def _start_outages_stream(
    inputs: Inputs, runner: StreamRunner, _: Settings
) -> StreamingQuery:
    return outages.track_outages(inputs.stream("pm25_raw"), runner)


def _start_fetch_health_stream(
    inputs: Inputs, runner: StreamRunner, _: Settings
) -> StreamingQuery:
    payload_streams = map(
        inputs.stream, ("weather_payloads", "flu_payloads", "aq_payloads")
    )
    return aggregates.track_fetch_health(
        union_response_statuses(*payload_streams), runner
    )


# Keyed by target table name.
STREAMS: dict[str, Callable[[Inputs, StreamRunner, Settings], StreamingQuery]] = {
    WEATHER.name: _start_weather_stream,
    FLU.name: _start_flu_stream,
    PM25.name: _start_pm25_stream,
    aggregates.PM25_WEATHER.name: _start_pm25_weather_stream,
    aggregates.CURRENT_CONDITIONS.name: _start_current_conditions_stream,
    outages.SENSOR_OUTAGES.name: _start_outages_stream,
    aggregates.FETCH_HEALTH.name: _start_fetch_health_stream,
}


def run_streams(
    table_names: Iterable[str], inputs: Inputs, runner: StreamRunner, settings: Settings
) -> None:
    """Run the given tables' streaming queries concurrently until all terminate. If one fails, stop the others."""
    active_queries: list[StreamingQuery] = []
    try:
        for table_name in table_names:
            active_queries.append(STREAMS[table_name](inputs, runner, settings))
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
