"""Velocity features: rolling application counts per phone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from instalake.functions.times import epoch_micros
from instalake.operators.sequences import (
    OrderedGroups,
    last_before,
    max_before,
    sum_before,
)
from instalake.operators.skew import RowSample
from instalake.sources.datasets import read_table
from instalake.workspace import materialize

_HOUR = 3600 * 10**6
_DAY = 24 * _HOUR

# Application lifecycle events. Timestamp ties are broken in this order, which makes both window bounds inclusive.
_EVENTS = _ARRIVES, _IS_COUNTED, _HOUR_ENDS, _DAY_ENDS, _TAKES_OVER = range(5)


def phone_activity(applications: DataFrame, **conditions: Column) -> DataFrame:
    """Compute recent activity for each application's phone, including the application itself and timestamp ties.

    Returns the application counts for the `last_hour` and `last_day`, the distinct people in the last day, and the
    previous application's ID. Each of `conditions` adds a cumulative count of the phone's matching applications.

    A sliding window would recount its whole frame for every row, so both code paths use running sums instead.
    Regular phones need one shuffle; hot keys too large for one task are split into slices.
    """
    arrivals = applications.where(isnotnull("ctn")).withColumn(
        "arrival", epoch_micros(col("received_at"))
    )
    hot_keys = RowSample(arrivals).hot_keys(["ctn"])
    if hot_keys is None:
        return _count_in_windows(arrivals, conditions)
    regular, skewed = (
        arrivals.join(broadcast(hot_keys), "ctn", how) for how in ("anti", "semi")
    )
    return _count_in_windows(regular, conditions).unionByName(
        _count_in_slices(skewed, conditions)
    )


def application_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the velocity features of every application that has a phone number."""
    return phone_activity(read_table(spark, data_dir, "applications"))


def _count_in_windows(arrivals: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Compute rolling counts as the current running count minus the running count before the window starts.

    Distinct people are counted by sessionizing their applications: a gap of more than a day ends one session and
    starts the next.
    """
    arrival, all_rows = col("arrival"), lit(True)
    by_phone = Window.partitionBy("ctn")
    by_person = Window.partitionBy("ctn", "iin").orderBy(arrival)

    def running_count(condition: Column, offset: int = 0) -> Column:
        return count_if(condition).over(
            by_phone.orderBy(arrival).rangeBetween(Window.unboundedPreceding, offset)
        )

    def is_session_boundary(gap: Column) -> Column:
        return isnotnull("iin") & coalesce(gap > _DAY, all_rows)

    flagged = arrivals.repartition("ctn").withColumns(
        {
            "comes": is_session_boundary(arrival - lag(arrival).over(by_person)),
            "goes": is_session_boundary(lead(arrival).over(by_person) - arrival),
        }
    )
    previous_id = lag("application_id").over(
        by_phone.orderBy(arrival, "application_id")
    )
    return flagged.withColumn("previous_id", previous_id).select(
        "application_id",
        (running_count(all_rows) - running_count(all_rows, -_HOUR - 1)).alias(
            "last_hour"
        ),
        (running_count(all_rows) - running_count(all_rows, -_DAY - 1)).alias(
            "last_day"
        ),
        (running_count(col("comes")) - running_count(col("goes"), -_DAY - 1)).alias(
            "iins_last_day"
        ),
        "previous_id",
        *(
            running_count(condition).alias(name)
            for name, condition in conditions.items()
        ),
    )


def _count_in_slices(arrivals: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Compute rolling counts with a sweep line: add 1 when an application arrives and subtract 1 when it expires.

    No row needs a lookback, so the events can be split at any point. If a person reapplies while still counted, the
    new application contributes to the distinct count only once the earlier one expires.
    """
    by_person = OrderedGroups.of(
        arrivals, ["ctn", "iin"], ["arrival", "application_id"]
    )
    visits = by_person.fold(
        counted_until=max_before(col("arrival") + _DAY)
    ).rows.select(
        "ctn",
        "application_id",
        "arrival",
        isnotnull("iin").alias("is_person"),
        when(col("counted_until") >= col("arrival"), col("counted_until")).alias(
            "takeover"
        ),
        *(
            condition.alias(f"counts_as_{name}")
            for name, condition in conditions.items()
        ),
    )
    visits = materialize(visits)

    event = col("event")
    is_output_event = event == _IS_COUNTED
    is_entry_event = event == when(isnull("takeover"), _ARRIVES).otherwise(_TAKES_OVER)
    by_phone = OrderedGroups.of(
        _explode_events(visits),
        ["ctn"],
        ["time", "event", "application_id"],
        RowSample(visits, _explode_events),
    )
    counts = by_phone.fold(
        last_hour=sum_before(when(event == _ARRIVES, 1).when(event == _HOUR_ENDS, -1)),
        last_day=sum_before(when(event == _ARRIVES, 1).when(event == _DAY_ENDS, -1)),
        iins_last_day=sum_before(
            when(col("is_person"), when(is_entry_event, 1).when(event == _DAY_ENDS, -1))
        ),
        previous_id=last_before(when(is_output_event, col("application_id"))),
        **{
            name: sum_before(when((event == _ARRIVES) & col(f"counts_as_{name}"), 1))
            for name in conditions
        },
    )
    return counts.rows.where(is_output_event).select(
        "application_id",
        "last_hour",
        "last_day",
        "iins_last_day",
        "previous_id",
        *conditions,
    )


def _explode_events(visits: DataFrame) -> DataFrame:
    event, arrival = col("event"), col("arrival")
    time = (
        when(event == _HOUR_ENDS, arrival + _HOUR)
        .when(event == _DAY_ENDS, arrival + _DAY)
        .when(event == _TAKES_OVER, col("takeover"))
        .otherwise(arrival)
    )
    return (
        visits.withColumn("event", explode(lit(list(_EVENTS))))
        .withColumn("time", time)
        .where(isnotnull("time"))
    )
