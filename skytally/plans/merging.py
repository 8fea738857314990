"""Upsert messages into the stored tables."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from skytally.ingest.constraints import dead_letters, validate_messages
from skytally.ingest.messages import deduplicate_messages, filter_by_topic
from skytally.operators.upsert import ARRIVALS_SCHEMA, ArrivalOrder, to_arrivals, upsert
from skytally.schemas import EVENT_KINDS, EventKind
from skytally.session import materialize, run_concurrently, staged
from skytally.sources.store import WeatherStore


def apply_messages(
    store: WeatherStore,
    messages: DataFrame,
    label: str,
    kinds: Sequence[EventKind] = EVENT_KINDS,
    order: ArrivalOrder = ArrivalOrder.BROKER,
) -> None:
    """Deduplicate and validate a batch, upsert the valid messages and quarantine the rest.

    Only changed rows are written, as one change set per table. Retrying with the same label
    completes an interrupted call.
    """
    with staged(validate_messages(deduplicate_messages(messages))) as validated:
        apply_validated(store, validated, label, kinds, order)


def apply_validated(
    store: WeatherStore,
    validated: DataFrame,
    label: str,
    kinds: Sequence[EventKind] = EVENT_KINDS,
    order: ArrivalOrder = ArrivalOrder.BROKER,
) -> None:
    """Like `apply_messages`, for messages that are already deduplicated, validated and staged."""

    def merge_table(kind: EventKind) -> None:
        table = store.table(kind)
        incoming_df = to_arrivals(validated, kind, order)
        with staged(table.matching(incoming_df)) as matched_df:
            table.commit(
                label, added=upsert(kind, incoming_df, matched_df), retired=matched_df
            )

    merge_tasks = [partial(merge_table, kind) for kind in kinds]
    run_concurrently(
        store.spark, [*merge_tasks, partial(quarantine, store, validated, label)]
    )


def quarantine(store: WeatherStore, validated: DataFrame, label: str) -> None:
    """Write rejected messages to the quarantine, skipping any that are already there."""
    store.quarantine.commit(label, store.quarantine.unseen(dead_letters(validated)))


def merge_backlog(
    store: WeatherStore,
    kind: EventKind,
    messages: DataFrame,
    history: DataFrame | None = None,
) -> DataFrame:
    """Upsert a large backlog in one batch, without rewriting unchanged rows in the store.

    Args:
        store: The store containing the target table.
        kind: The event kind, which selects the target table.
        messages: The backlog. Other topics are ignored, and rejected messages are quarantined.
        history: Valid rows to merge into instead of the table's current rows. If given, the table
            is overwritten with the merged result.

    Returns:
        The inserted and updated rows, with their `action` and `messages` count.
    """
    table = store.table(kind)
    key_cols = list(kind.key)
    label = f"backlog-{uuid.uuid4().hex}"
    with staged(
        validate_messages(deduplicate_messages(filter_by_topic(messages, kind)))
    ) as validated:
        incoming_df = to_arrivals(validated, kind)
        if history is None:
            matched_df = table.matching(incoming_df)
        else:
            matched_df = history.join(
                incoming_df.select(*key_cols).distinct(), key_cols, "left_semi"
            )
        merge_task = partial(materialize, upsert(kind, incoming_df, matched_df))
        merged_df, _ = run_concurrently(
            store.spark, [merge_task, partial(quarantine, store, validated, label)]
        )
        if history is None:
            table.commit(label, added=merged_df, retired=matched_df)
        else:
            unchanged_df = history.join(merged_df, key_cols, "left_anti")
            table.write_snapshot(
                unchanged_df.unionByName(merged_df, allowMissingColumns=True)
            )
    return merged_df.drop(*ARRIVALS_SCHEMA.names)
