"""Origin and destination metrics for silver trips. Non-hourly metrics use per-route aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    stack,
    struct,
    to_date,
    when,
)

from cabtally import columns as c
from cabtally.functions.clock import (
    MICROS_PER_HOUR,
    from_micros,
    time_bucket,
    to_micros,
)
from cabtally.operators.ordering import top_k_per_group
from cabtally.operators.running import add_running_totals

UNKNOWN_BOROUGH = "Unknown"


def route_totals(silver: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``trips`` and sum ``revenue``, ``fares`` and ``minutes`` per directed route."""
    return silver.groupBy(*c.ROUTE, *extra_keys).agg(
        count("*").alias("trips"),
        F.sum(c.TOTAL).alias("revenue"),
        F.sum(c.FARE).alias("fares"),
        F.sum(c.MINUTES).alias("minutes"),
    )


def explode_trip_events(silver: DataFrame) -> DataFrame:
    """Explode each trip into a pickup event and a dropoff event.

    Each row has the zone, the timestamp ``at`` in microseconds, and ``starts`` (true for pickups).
    """
    events = stack(
        lit(2),
        *(col(c.ORIGIN), to_micros(c.PICKUP), lit(True)),
        *(col(c.DESTINATION), to_micros(c.DROPOFF), lit(False)),
    )
    return silver.select(events).toDF(c.ZONE, "at", "starts")


def with_borough(
    df: DataFrame, zones: DataFrame, zone_col: str, output_col: str
) -> DataFrame:
    """Add the borough for ``zone_col``, defaulting to ``Unknown``. Supports streaming input."""
    boroughs = zones.select(
        col(c.ZONE).alias(zone_col), col("borough").alias(output_col)
    )
    return df.join(boroughs, zone_col, "left").fillna(UNKNOWN_BOROUGH, output_col)


def zone_metrics(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Return names, pickups, dropoffs and revenue for every zone in the lookup or the trip data."""
    endpoints = route_totals(silver).selectExpr(
        "*", f"stack(2, {c.ORIGIN}, true, {c.DESTINATION}, false) AS ({c.ZONE}, starts)"
    )
    traffic = endpoints.groupBy(c.ZONE).agg(
        expr("sum(trips) FILTER (WHERE starts) AS pickups"),
        expr("sum(trips) FILTER (WHERE NOT starts) AS dropoffs"),
        expr("sum(revenue) FILTER (WHERE starts) AS revenue"),
        expr("sum(fares) FILTER (WHERE starts) AS fares"),
        count_if("starts").alias("destinations"),
    )
    return zones.join(traffic, c.ZONE, "full").selectExpr(
        c.ZONE,
        "borough",
        "zone_name",
        "zeroifnull(pickups) AS pickups",
        "zeroifnull(dropoffs) AS dropoffs",
        "zeroifnull(revenue) AS total_revenue",
        "fares / pickups AS avg_fare",
        "zeroifnull(destinations) AS destination_count",
    )


def borough_flows(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, revenue, average duration and share of the origin's trips per borough pair."""
    routes = with_borough(route_totals(silver), zones, c.ORIGIN, "pickup_borough")
    routes = with_borough(routes, zones, c.DESTINATION, "dropoff_borough")
    flows = routes.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("total_trips"),
        F.sum("revenue").alias("total_revenue"),
        expr("sum(minutes) / sum(trips) AS avg_duration_min"),
    )
    return flows.withColumn(
        "origin_share", _share_of_group("total_trips", "pickup_borough")
    )


def airport_traffic(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per airport and hour of day, for sizing taxi stands.

    A negative ``net_inflow`` means that many cabs had to drive to the airport empty.
    """
    hour = pmod(time_bucket(col("at"), MICROS_PER_HOUR), lit(24)).cast("int")
    hourly = (
        explode_trip_events(silver)
        .groupBy(c.ZONE, hour.alias("hour_of_day"))
        .agg(*_traffic_aggregates())
    )
    airports = zones.filter(col("service_zone") == "Airport").select(
        c.ZONE, "zone_name"
    )
    return airports.join(hourly, c.ZONE)


def top_destinations(silver: DataFrame, k: int = 3) -> DataFrame:
    """Return each zone's ``k`` most frequent destinations, separately for weekdays and weekends."""
    group_cols = [c.ORIGIN, c.WEEKEND]
    routes = route_totals(silver, c.WEEKEND).withColumn(
        "origin_share", _share_of_group("trips", *group_cols)
    )
    top_routes = top_k_per_group(
        routes, group_cols, [desc("trips"), c.DESTINATION], k, "destination_rank"
    )
    return top_routes.selectExpr(
        *group_cols,
        "destination_rank",
        c.DESTINATION,
        "trips AS trip_count",
        "fares / trips AS avg_fare",
        "origin_share",
    )


def route_concentration(silver: DataFrame) -> DataFrame:
    """Rank all routes by trip count, with cumulative shares and reverse-direction trip counts."""
    two_way_trips = F.sum("trips").over(
        Window.partitionBy(least(*c.ROUTE), greatest(*c.ROUTE))
    )
    trips = col("trips")
    routes = route_totals(silver).withColumns(
        {
            "return_trips": when(col(c.ORIGIN) == col(c.DESTINATION), trips).otherwise(
                two_way_trips - trips
            ),
            "routes": lit(1),
        }
    )
    # Most routes tie on a low trip count, so include the origin in the bucket key to reduce skew.
    bucket_key = struct((-trips).alias("fewer"), c.ORIGIN)
    ranked = add_running_totals(
        routes, [], [c.DESTINATION], ["routes", "trips", "revenue"], bucket_key
    )
    return ranked.selectExpr(
        *c.ROUTE,
        "trips AS trip_count",
        "routes_so_far AS route_rank",
        "trips_so_far / trips_overall AS cumulative_trip_share",
        "revenue_so_far AS cumulative_revenue",
        "return_trips",
    )


def hourly_net_flow(silver: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight."""
    intraday_window = Window.partitionBy(c.ZONE, to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        explode_trip_events(silver)
        .groupBy(c.ZONE, time_bucket(col("at"), MICROS_PER_HOUR).alias("hour_start"))
        .agg(*_traffic_aggregates())
        .withColumn("hour_start", from_micros(col("hour_start") * MICROS_PER_HOUR))
        .withColumn("day_net_inflow", F.sum("net_inflow").over(intraday_window))
    )


def _traffic_aggregates() -> list[Column]:
    """Return pickup, dropoff and net inflow aggregates for :func:`explode_trip_events` output."""
    pickups = count_if("starts")
    dropoffs = count_if(~col("starts"))
    net_inflow = dropoffs - pickups
    return [
        pickups.alias("pickups"),
        dropoffs.alias("dropoffs"),
        net_inflow.alias("net_inflow"),
    ]


def _share_of_group(value_col: str, *group_by: str) -> Column:
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_by))
