"""Match refunds to earlier purchases of the same item from the same vendor in LIFO order.

Each entry spans an interval of its group's running balance: a purchase raises the balance and a refund
lowers it. At any balance level, a refund offsets the latest purchase that crossed that level, so groups of
any size can be matched in two parallel passes. The first matches entries within time-ordered range partitions.
The second splits the remainders of groups that span partitions into balance bands, each matched independently.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from decimal import Decimal
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, greatest, least, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema

from outlay.functions.numbers import integer_divide
from outlay.operators.summaries import total_spend
from outlay.scale.joins import lookup_join
from outlay.scale.ordering import ordered_scan
from outlay.scale.scratch import materialize
from outlay.scale.shipping import ship_library

ENTRIES_PER_BAND = 100_000
_GROUP_KEYS = ("vendor", "items")
_SORT_KEYS = ("date", "is_refund", "expenseid")
_MATCH_COLUMNS = ("refund_id", "refund_date", "purchase_id", "purchase_date")
_ROWS_PER_BATCH = 10_000


class _RefundLedger:
    """Track the unmatched purchases and refunds for one key as (id, date, amount) tuples."""

    def __init__(self) -> None:
        self.purchases: list[tuple] = []
        self.refunds: list[tuple] = []

    def book(self, expenseid: int, entry_date: date, value: Decimal) -> Iterator[tuple]:
        """Record the next entry and yield the ``_MATCH_COLUMNS`` values and amount of each resulting match."""
        if value > 0:
            self.purchases.append((expenseid, entry_date, value))
        refund_remaining = max(-value, 0)
        while refund_remaining and self.purchases:
            *purchase, purchase_remaining = self.purchases.pop()
            matched_amount = min(purchase_remaining, refund_remaining)
            yield expenseid, entry_date, *purchase, matched_amount
            refund_remaining -= matched_amount
            if purchase_remaining > matched_amount:
                self.purchases.append((*purchase, purchase_remaining - matched_amount))
        if refund_remaining:
            self.refunds.append((expenseid, entry_date, refund_remaining))

    def rests(self, is_open: bool) -> Iterator[tuple]:
        """Yield remainders as match rows with one side null. Include purchases only if more refunds may follow."""
        yield from (
            (expenseid, entry_date, None, None, amount, is_open)
            for expenseid, entry_date, amount in self.refunds
        )
        if is_open:
            yield from ((None, None, *purchase, is_open) for purchase in self.purchases)


def _match_partition(rows: Iterable[tuple], num_key_columns: int) -> Iterator[tuple]:
    """Match a sorted partition. Only its first and last keys can span partitions, so only their remainders are open."""
    last_key, ledger = (), _RefundLedger()
    for group_index, (key, entries) in enumerate(
        groupby(rows, lambda row: row[:num_key_columns])
    ):
        yield from (
            last_key + remainder for remainder in ledger.rests(is_open=group_index == 1)
        )
        last_key, ledger = key, _RefundLedger()
        for entry in entries:
            yield from (
                (*key, *match, False) for match in ledger.book(*entry[num_key_columns:])
            )
    yield from (last_key + remainder for remainder in ledger.rests(is_open=True))


def _match_within_partitions(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each partition's matches and remainders, flagging remainders that may match elsewhere as ``open``."""
    match_exprs = map("{} AS {}".format, ("expenseid", "date") * 2, _MATCH_COLUMNS)
    output_schema = entries.selectExpr(
        *keys, *match_exprs, "value AS amount", "true AS open"
    ).schema.toNullable()

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = _match_partition(
            (row for batch in batches for row in zip(*batch.to_pydict().values())),
            len(keys),
        )
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_rows)), schema=to_arrow_schema(output_schema)
            )

    ship_library(entries.sparkSession)
    sorted_entries = entries.sortWithinPartitions(*keys, *_SORT_KEYS)
    return sorted_entries.select(*keys, "expenseid", "date", "value").mapInArrow(
        match_batches, output_schema
    )


def _build_ledger_entries(silver: DataFrame) -> DataFrame:
    """Compute the net ``value`` per expense and date for groups with at least one negative row."""
    expenses = silver.select(*_GROUP_KEYS, "date", "expenseid", "total_cost").dropna()
    refund_groups = materialize(
        expenses.where("total_cost < 0").select(*_GROUP_KEYS).distinct()
    )
    entries = total_spend(
        lookup_join(expenses, refund_groups, _GROUP_KEYS, "left_semi"),
        [*_GROUP_KEYS, "date", "expenseid"],
        "value",
    )
    return entries.where("value != 0").withColumn("is_refund", col("value") < 0)


def _split_into_bands(remainders: DataFrame, band_entries: int) -> DataFrame:
    """Convert open remainders back to ledger entries, splitting each at the balance band boundaries it crosses."""
    entries = remainders.selectExpr(
        *_GROUP_KEYS,
        "coalesce(refund_date, purchase_date) AS date",
        "refund_id IS NOT NULL AS is_refund",
        "coalesce(refund_id, purchase_id) AS expenseid",
        "if(refund_id IS NULL, amount, -amount) AS value",
        "amount",
        "1L AS entries",
    )
    # Offset the running balance by the group's total absolute amount so that it is never negative.
    balance = (col("running_value") + col("group_amount")).cast("decimal(34,2)")
    low, high = (
        bound_fn(balance, balance - col("value")) for bound_fn in (least, greatest)
    )
    band_width = ceil(
        col("group_amount") / ceil(col("group_entries") / band_entries)
    ).cast("decimal(32,0)")
    band_start = (col("band") * band_width).cast("decimal(34,2)")
    overlap = (least(high, band_start + band_width) - greatest(low, band_start)).cast(
        remainders.schema["amount"].dataType
    )
    return (
        ordered_scan(
            entries, _GROUP_KEYS, _SORT_KEYS, sums=["value", "amount", "entries"]
        )
        .withColumn(
            "band",
            explode(
                sequence(
                    integer_divide(low, band_width), integer_divide(high, band_width)
                )
            ),
        )
        .select(
            *_GROUP_KEYS,
            "band",
            *_SORT_KEYS,
            when(col("is_refund"), -overlap).otherwise(overlap).alias("value"),
        )
    )


def match_refunds(silver: DataFrame, band_entries: int = ENTRIES_PER_BAND) -> DataFrame:
    """Return one row per refund-purchase match, plus one with a null purchase for each unmatched refund amount.

    Within a day, purchases sort before refunds, then by ascending id. A refund never matches a later purchase.
    Rows with a null id, vendor, item, date or amount are excluded.
    """
    partition_results = materialize(
        _match_within_partitions(
            _build_ledger_entries(silver).repartitionByRange(*_GROUP_KEYS, *_SORT_KEYS),
            _GROUP_KEYS,
        )
    ).rows
    bands = _split_into_bands(
        partition_results.where("open"), band_entries
    ).repartition(*_GROUP_KEYS, "band")
    cross_partition_results = (
        _match_within_partitions(bands, [*_GROUP_KEYS, "band"])
        .where("refund_id IS NOT NULL")
        .groupBy(*_GROUP_KEYS, *_MATCH_COLUMNS)
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        partition_results.where("NOT open")
        .drop("open")
        .unionByName(cross_partition_results)
    )
