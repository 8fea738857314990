"""Upsert events into table rows by key.

Some columns are first-write-wins and the rest are last-write-wins, based on arrival order rather
than event time. Each merged row stores its first and last arrival, so upserts are idempotent and
independent of processing order and batching.
"""

from enum import Enum

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.schemas import INT, LONG, EventKind, make_schema

_ARRIVAL_TYPE = make_schema(source=INT, major=LONG, minor=LONG)

# Rows that were loaded rather than upserted have null arrivals, so they sort before every message.
ARRIVALS_SCHEMA = make_schema(first_arrival=_ARRIVAL_TYPE, last_arrival=_ARRIVAL_TYPE)
ARRIVAL_DIGITS = 20 * len(_ARRIVAL_TYPE)


class ArrivalOrder(Enum):
    """The sort key that defines message arrival order.

    If a table receives both kinds, backfilled messages sort before those from the broker.
    """

    FETCH = "0, fetched_ns, msg_offset"
    BROKER = "1, msg_partition, msg_offset"


def to_arrivals(
    validated: DataFrame, kind: EventKind, order: ArrivalOrder = ArrivalOrder.BROKER
) -> DataFrame:
    """Convert the valid messages of one kind to table rows with arrival keys based on `order`."""
    arrival = f"CAST(struct({order.value}) AS {_ARRIVAL_TYPE.simpleString()})"
    return validated.filter(f"detail IS NULL AND topic = '{kind.topic}'").selectExpr(
        *kind.fields.names,
        "msg_timestamp AS created_at",
        f"{arrival} AS first_arrival",
        f"{arrival} AS last_arrival",
    )


def arrival_sort_key_sql(arrival: str) -> str:
    """Return SQL that encodes an arrival as a sortable digit string, for stores without structs."""
    parts = (
        f"lpad(string({arrival}.{name} + {2**63}), 20, '0')"
        for name in _ARRIVAL_TYPE.names
    )
    return f"nvl(concat({', '.join(parts)}), '0')"


def upsert(
    kind: EventKind, arrivals: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return one merged row per key, with its `action` and its `messages` count.

    `existing` holds the stored rows whose keys appear in `arrivals`.
    """
    versions = arrivals.selectExpr("*", "true AS is_message")
    if existing is not None:
        versions = versions.unionByName(existing, allowMissingColumns=True)
    return (
        versions.groupBy(*kind.key)
        .agg(
            *named(
                earliest=f"min(struct(first_arrival, {', '.join(kind.fixed)}))",
                latest=f"max(struct(last_arrival, {', '.join(kind.replaced)}))",
                action="IF(count(is_message) < count(*), 'updated', 'inserted')",
                messages="count(is_message)",
            )
        )
        .selectExpr("*", "earliest.*", "latest.*")
        .selectExpr(*kind.schema.names, *ARRIVALS_SCHEMA.names, "action", "messages")
    )
