"""Assign newly opened contracts on arrival to the best-ranked office with free quota."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from allotra.keys import CELL_KEYS, CONTRACT_COLUMNS
from allotra.operators.events import valid_events
from allotra.operators.filling import fill_in_order
from allotra.operators.quotas import (
    count_contracts_by_cell,
    subtract_used_quota,
    initial_free_quota,
)
from allotra.operators.skew import min_row_per_key
from allotra.sources.upserts import UpsertTable
from allotra.staging import empty_table, broadcast_if_small, stage, union_all
from allotra.streaming.sinks import start_batches

_ARRIVAL_ORDER_TYPE = "struct<received_at: timestamp, event_id: bigint>"
_SCHEMA = f"""
    contract_id string, party_id string, portfolio string, region string, tracker_flag int,
    turn {_ARRIVAL_ORDER_TYPE}, dest_code string, out_of_order boolean
"""


class ArrivalPlacer:
    """Assigns each new contract to at most one office. Placements are never revised.

    Within a batch, arrivals are ordered by ``received_at`` and ``event_id``; batches follow the
    order in which the feed's files land. An arrival that sorts before one from an earlier batch
    is placed using the quota still free at that point, and is reported by :meth:`out_of_order`.

    A batch commits its placements and then the remaining quota, each once per batch label, so a
    failure between any two steps cannot lose or double-count quota. A group's arrivals are
    distributed across tasks instead of passing through a single state key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = UpsertTable(spark, f"{folder}/placements", ["contract_id"])
        self._room = UpsertTable(spark, f"{folder}/room", CELL_KEYS)

    def start(
        self,
        feed: DataFrame,
        contracts: DataFrame,
        quotas: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start placing contracts from a stream of raw feed events.

        Each cell's free quota is initialized on the first start only: its quota, from ``quotas``
        with a ``merit_rank``, minus the cleaned ``contracts`` that the office already operates.
        """
        free_quota = subtract_used_quota(
            initial_free_quota(quotas, "merit_rank"),
            count_contracts_by_cell(contracts, "operating_code"),
        )
        self._room.create(
            free_quota.withColumn("last_turn", F.lit(None).cast(_ARRIVAL_ORDER_TYPE))
        )
        placements = empty_table(self._spark, StructType.fromDDL(_SCHEMA))
        self._known.create(union_all([placements, contracts.select("contract_id")]))
        open_events = valid_events(feed).filter("change_kind = 'open'")
        return start_batches(
            open_events.select("received_at", "event_id", *CONTRACT_COLUMNS),
            self._place,
            self._folder,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per arrival; ``dest_code`` is null if its group had no free quota."""
        return self._arrivals("turn IS NOT NULL")

    def out_of_order(self) -> DataFrame:
        """Return arrivals processed after a later one, which may have taken their quota."""
        return self._arrivals("out_of_order")

    def _arrivals(self, condition: str) -> DataFrame:
        return (
            self._known.read()
            .filter(condition)
            .select(*CONTRACT_COLUMNS, "turn.event_id", "dest_code")
        )

    def _place(self, open_events: DataFrame, batch_label: str) -> None:
        if self._room.change(batch_label) is not None:
            return
        free_quota = broadcast_if_small(self._room.read())
        placements = self._known.change(batch_label)
        if placements is None:
            first_opens = stage(min_row_per_key(open_events, ["contract_id"]), "opens")
            existing_contracts = self._known.read(
                among=first_opens.select("contract_id")
            )
            arrivals = first_opens.join(existing_contracts, "contract_id", "left_anti")
            arrival_order = F.struct("received_at", "event_id")
            assigned = fill_in_order(
                arrivals, free_quota, ["merit_rank"], ["received_at", "event_id"]
            )
            new_placements = assigned.select(
                *CONTRACT_COLUMNS,
                arrival_order.alias("turn"),
                F.col("office_code").alias("dest_code"),
                (arrival_order < free_quota.agg(F.max("last_turn")).scalar()).alias(
                    "out_of_order"
                ),
            )
            placements = self._known.upsert(new_placements, batch_label)
        high_water_mark = F.greatest(
            "last_turn", placements.agg(F.max("turn")).scalar()
        )
        remaining_quota = subtract_used_quota(
            free_quota, count_contracts_by_cell(placements, "dest_code")
        ).withColumn("last_turn", high_water_mark)
        self._room.upsert(remaining_quota, batch_label)
