"""Merging of the order feed into the published orders, batch by batch.

A batch is one calendar day of ``ingested_at``, or one micro-batch of a
stream. Batches are merged oldest first and insert only, keyed by order id. An
order is decided by its first delivered record (smallest ``feed_seq``): if that
record passes cleaning it is inserted once, otherwise the order stays out, and
later records of a decided order never insert or replace anything.

Each merge adds one part to the published orders and one to the ids decided so
far, accepted or not, and a single commit names both together with the days or
the micro-batch that they hold. So a stop at any point leaves the table as it
was before the merge or as it is after it, and a restart goes on from there.

A merge moves its own records and reads one narrow column of decided ids.
Small parts are put together every so often, so that their number stays low.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.cleaning import keep_first_in_place, validate_and_price
from storelens.session import drop_staged, stage_table
from storelens.sources.published import (
    CLEAN_ORDERS_SCHEMA,
    ORDERS,
    ORDERS_LAYOUT,
    PUBLISHED_ORDERS_SCHEMA,
    TableStore,
    with_month,
)

DECIDED = "decided_orders"
_DECIDED_SCHEMA = T.StructType([T.StructField("order_id", T.LongType())])
SMALL_PARTS = 32
MERGED = "merged-"


class IncrementalOrderLoad:
    """Insert-only, resumable merging of feed records into a store's published orders."""

    def __init__(self, store: TableStore):
        self.store = store

    def _head(self) -> dict:
        """The latest commit; orders that a full load published know nothing of decided ids and are started anew."""
        head = self.store.head(ORDERS)
        if head and "decided" in head:
            return head
        return {"seq": head["seq"] if head else 0, "parts": [], "decided": [], "days": {}, "batch": -1}

    def applied_days(self) -> list[dt.date]:
        return [dt.date.fromisoformat(day) for day in sorted(self._head()["days"])]

    def _pending(self, feed: DataFrame, through: dt.date | str | None) -> dict[dt.date, int]:
        days = feed.groupBy(F.to_date("ingested_at").alias("day")).agg(F.count("*").alias("records"))
        days = days.where("day is not null")
        if through is not None:
            days = days.where(F.col("day") <= F.lit(str(through)).cast("date"))
        done = self._head()["days"]
        found = {row["day"]: row["records"] for row in days.orderBy("day").collect()}
        return {day: records for day, records in found.items() if done.get(str(day)) != records}

    def pending_days(self, feed: DataFrame, through: dt.date | str | None = None) -> list[dt.date]:
        """Delivery days that the feed has more records of than were merged, oldest first."""
        return list(self._pending(feed, through))

    def apply(self, feed: DataFrame, through: dt.date | str | None = None, days_at_once: int = 366) -> int:
        """Merge every pending delivery day up to ``through``, oldest first; returns their number.

        Up to ``days_at_once`` days that wait are merged and committed
        together, which gives the same rows as one by one, since feed_seq
        grows with delivery. Where orders of a full load are replaced, all days
        that wait are one commit, so that readers never see fewer orders.
        """
        pending = self._pending(feed, through)
        days = list(pending)
        if self.store.exists(ORDERS) and not self._head()["parts"]:
            days_at_once = max(len(days), 1)
        for first in range(0, len(days), days_at_once):
            batch = days[first : first + days_at_once]
            begin, end = (F.lit(str(day)).cast("timestamp_ntz") for day in (batch[0], batch[-1] + dt.timedelta(days=1)))
            # the range reaches the Parquet scan; the list then keeps only pending days
            delivered = (F.col("ingested_at") >= begin) & (F.col("ingested_at") < end)
            delivered &= F.to_date("ingested_at").isin([str(day) for day in batch])
            self._merge(feed.where(delivered), days={str(day): pending[day] for day in batch})
            self._put_together(DECIDED, "decided", _DECIDED_SCHEMA)
            self._put_together(ORDERS, "parts", PUBLISHED_ORDERS_SCHEMA, **ORDERS_LAYOUT)
        return len(days)

    def apply_micro_batch(self, records: DataFrame, batch_id: int) -> bool:
        """Merge a stream's micro-batch; False if it was merged before.

        A repeated batch keeps parts that an earlier try finished, so a reader
        that follows the folder sees every order in one file only. For the same
        reason only the decided ids are put together.
        """
        if batch_id <= self._head()["batch"]:
            return False
        self._merge(records, part=f"batch-{batch_id}", batch=batch_id)
        self._put_together(DECIDED, "decided", _DECIDED_SCHEMA)
        return True

    def _merge(
        self, records: DataFrame, days: dict[str, int] | None = None, batch: int = -1, part: str | None = None
    ) -> None:
        head = self._head()
        firsts = keep_first_in_place(records.where(F.col("order_id").isNotNull()))
        if head["decided"]:
            # The decided ids are looked through with the batch's ids, which Spark broadcasts when they are small.
            decided = self.store.read_parts(DECIDED, head["decided"], _DECIDED_SCHEMA)
            seen = decided.join(records.select("order_id"), "order_id", "left_semi")
            firsts = firsts.join(seen, "order_id", "left_anti")
        new = stage_table(firsts, "first-records")
        accepted = with_month(validate_and_price(new).select(*CLEAN_ORDERS_SCHEMA.names))
        orders_part = self.store.write_part(ORDERS, accepted, **ORDERS_LAYOUT, part=part)
        decided_part = self.store.write_part(DECIDED, new.select("order_id"), part=part)
        self.store.commit(
            ORDERS,
            [*head["parts"], orders_part],
            head,
            decided=[*head["decided"], decided_part],
            days=head["days"] | (days or {}),
            batch=max(batch, head["batch"]),
        )
        drop_staged(new)

    def _put_together(self, table: str, key: str, schema: T.StructType, **layout) -> None:
        """Write many small parts of a table as one, each row once."""
        head = self._head()
        small = [part for part in head[key] if not part.startswith(MERGED)]
        if len(small) < SMALL_PARTS:
            return
        rows = self.store.read_parts(table, small, schema)
        merged = self.store.write_part(table, rows, **layout, part=f"{MERGED}{uuid.uuid4().hex}")
        changed = head | {key: [*[part for part in head[key] if part.startswith(MERGED)], merged]}
        self.store.commit(ORDERS, changed["parts"], head, **{k: changed[k] for k in ("decided", "days", "batch")})
