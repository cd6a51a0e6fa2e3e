"""Live view definitions. Results are independent of arrival order, micro-batch boundaries and restarts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    to_date,
    to_json,
    unix_date,
    when,
    zeroifnull,
)

from lendlake import tables
from lendlake.functions.arithmetic import MONEY
from lendlake.functions.credit import clamp_score
from lendlake.functions.dates import truncate_to_hour
from lendlake.functions.payments import FAILED, is_success
from lendlake.operators import arrears, history
from lendlake.operators.activity import REACTIVATION_GAP_DAYS
from lendlake.operators.joins import broadcast_or_sort_merge, narrowed_to
from lendlake.sources.layout import PARTITION_COLUMN
from lendlake.sources.releases import Draft
from lendlake.streaming.live_view import PARTS, LiveView, upsert_changes
from lendlake.streaming.state import (
    build_changelog,
    build_gaps_state_spec,
    deduplicate_within_tasks,
    build_versions_state_spec,
)


def _placed(rows: DataFrame, partition_expr: Column) -> DataFrame:
    """Add partition columns derived from each row's own values. Rows flagged ``is_withdrawn`` become deletes."""
    is_upsert = ~col("is_withdrawn") if "is_withdrawn" in rows.columns else lit(True)
    return rows.withColumns(
        {
            PARTITION_COLUMN: when(is_upsert, partition_expr),
            PARTS: array(partition_expr),
        }
    ).drop("is_withdrawn")


class PaymentStates(LiveView):
    """The latest state of each payment by ``message_id``. A late message with a lower id never overwrites it.

    Partitioned by ``occurred_at``. A correction can move a payment, so the state tracks every partition seen for it.
    """

    name = "payment_states"
    feed = tables.PAYMENT_FEED
    schema = (
        "txn_id string, message_id bigint, occurred_at timestamp_ntz, customer_id string, amount decimal(14,2), "
        "status string"
    )
    key = ("txn_id",)

    def _changes(self, feed: DataFrame) -> DataFrame:
        partition_expr = self._partitioning.by_time("occurred_at")
        message = struct(
            "message_id",
            "occurred_at",
            "customer_id",
            "amount",
            "status",
            partition_expr.alias(PARTITION_COLUMN),
        )
        return (
            feed.groupBy("txn_id")
            .agg(
                max_by(message, "message_id").alias("latest"),
                collect_set(partition_expr).alias(PARTS),
            )
            .select("txn_id", "latest.*", PARTS)
        )


class ChannelHours(LiveView):
    """Hourly message count, failure count, successful amount and maximum response time per channel."""

    name = "channel_hours"
    feed = tables.PAYMENT_FEED
    schema = (
        "hour_start timestamp_ntz, channel_id string, messages bigint, failed_messages bigint, "
        f"success_amount {MONEY}, max_response_ms int"
    )
    key = ("hour_start", "channel_id")

    def _changes(self, feed: DataFrame) -> DataFrame:
        messages_df = feed.filter(isnotnull("occurred_at")).select(
            "message_id",
            truncate_to_hour("occurred_at").alias("hour_start"),
            "channel_id",
            "status",
            "amount",
            "response_ms",
        )
        deduplicated_df = deduplicate_within_tasks(
            messages_df, ["message_id"], "message_id"
        ).dropDuplicates(["message_id"])
        hourly_df = deduplicated_df.groupBy(*self.key).agg(
            count("*").alias("messages"),
            count_if(col("status") == FAILED).alias("failed_messages"),
            zeroifnull(F.sum(when(is_success(), col("amount"))))
            .cast(MONEY)
            .alias("success_amount"),
            F.max("response_ms").alias("max_response_ms"),
        )
        return _placed(hourly_df, self._partitioning.by_time("hour_start"))


class CustomerHistory(LiveView):
    """SCD Type 2 customer history, in which a late change can split or merge versions.

    Versions are partitioned by ``valid_from`` and stored without ``valid_to``, which :meth:`read` derives from the next
    version. Closing a version therefore never rewrites it, and a micro-batch touches only the partitions of its changes.
    """

    name = "customer_history"
    feed = tables.CUSTOMER_FEED
    schema = "customer_id string, valid_from date, valid_to date, is_current boolean, segment string, credit_score int"
    key = ("customer_id", "valid_from")

    def _changes(self, feed: DataFrame) -> DataFrame:
        valid_df = feed.filter(history.change_rejection_reason().isNull()).withColumn(
            "credit_score", clamp_score("credit_score")
        )
        effective_day = unix_date("effective_on").alias("day")
        tracked_json = to_json(struct(*history.TRACKED_COLUMNS)).alias("value")
        events_df = valid_df.select(
            "customer_id", effective_day, "change_id", tracked_json
        )
        events_df = deduplicate_within_tasks(
            events_df, ["customer_id", "day"], "change_id"
        )
        versions_df = build_changelog(events_df, build_versions_state_spec()).select(
            "customer_id",
            date_from_unix_date("first_day").alias("valid_from"),
            inline(
                array(
                    from_json("value", valid_df.select(*history.TRACKED_COLUMNS).schema)
                )
            ),
            "is_withdrawn",
        )
        return _placed(versions_df, self._partitioning.by_time("valid_from"))

    def _completed(self, stored_df: DataFrame) -> DataFrame:
        """Derive ``valid_to`` and ``is_current``. At most one version per customer per day bounds the window size."""
        next_valid_from = lead("valid_from").over(
            Window.partitionBy("customer_id").orderBy("valid_from")
        )
        return stored_df.withColumn(
            "valid_to", date_sub(next_valid_from, 1)
        ).withColumn("is_current", isnull("valid_to"))


class Reactivations(LiveView):
    """Customers who paid again after long inactivity. A late-arriving payment in the gap updates or retracts the row."""

    name = "reactivations"
    feed = tables.PAYMENT_FEED
    schema = "customer_id string, reactivated_on date, previous_txn_on date, days_inactive int"
    key = ("customer_id", "reactivated_on")

    def _changes(self, feed: DataFrame) -> DataFrame:
        active_days_df = feed.filter(is_success()).select(
            "customer_id", unix_date(to_date("occurred_at")).alias("day")
        )
        events_df = deduplicate_within_tasks(
            active_days_df.dropna(), active_days_df.columns, "day"
        )
        reactivations_df = build_changelog(
            events_df, build_gaps_state_spec(REACTIVATION_GAP_DAYS)
        ).select(
            "customer_id",
            date_from_unix_date("day_after").alias("reactivated_on"),
            date_from_unix_date("day_before").alias("previous_txn_on"),
            (col("day_after") - col("day_before")).alias("days_inactive"),
            "is_withdrawn",
        )
        return _placed(reactivations_df, self._partitioning.by_time("reactivated_on"))

    def _store(self, draft: Draft, changes_df: DataFrame) -> None:
        """Upsert the changes, skipping rows identical to stored ones to avoid needless partition rewrites."""
        if self.name in draft.tables:
            partitions = [
                partition
                for (partition,) in changes_df.select(PARTITION_COLUMN)
                .dropna()
                .distinct()
                .collect()
            ]
            stored_df = draft.read(self.name, partitions)
            changes_df = changes_df.join(
                broadcast_or_sort_merge(stored_df), stored_df.columns, "left_anti"
            )
        super()._store(draft, changes_df)


class LoanArrears(LiveView):
    """Days past due and write-off status per loan. A late correction can reverse a write-off.

    The state has one row per block of 32 steps, holding the latest movement for each step. Typical loans fit in block
    0. Overflow blocks are compacted and stored whenever they change, and these summaries are merged hierarchically, so
    even a very long loan is distributed across tasks. Block 0 tracks which partitions contain the loan's summaries, and
    a micro-batch reads only those. Loans are partitioned by their latest ``received_at``.
    """

    name = "loan_arrears"
    feed = tables.ARREARS_FEED
    schema = "contract_no bigint, last_step int, dpd int, peak_dpd int, is_written_off boolean"
    key = ("contract_no",)

    _SUMMARIES = "further_blocks"
    _BLOCK_BITS, _MERGED_BITS = 5, (16, 24)

    def _summary_partition(self) -> Column:
        return self._partitioning.by_hash(
            "contract_no", shiftright("step_no", self._MERGED_BITS[0])
        )

    def _changes(self, feed: DataFrame) -> DataFrame:
        # Route every movement to block 0 too, so it is emitted on each change to the loan and tracks all its partitions.
        step_block = shiftright("step_no", self._BLOCK_BITS)
        target_blocks = array_distinct(array(step_block, lit(0)))
        slot = col("step_no") - shiftleft("block", self._BLOCK_BITS)
        slot_movement_ids = (
            when(slot == index, col("movement_id"))
            for index in range(2**self._BLOCK_BITS)
        )
        deltas = array(
            *(
                max_by(zeroifnull("dpd_delta"), movement_id)
                for movement_id in slot_movement_ids
            )
        )
        return (
            feed.withColumn("block", explode(target_blocks))
            .groupBy("contract_no", "block")
            .agg(
                deltas.alias("deltas"),
                collect_set(self._partitioning.by_time("received_at")).alias(PARTS),
                collect_set(when(step_block != 0, self._summary_partition())).alias(
                    "summary_parts"
                ),
            )
        )

    def _segments(self, blocks_df: DataFrame) -> DataFrame:
        steps_df = blocks_df.select(
            "contract_no", "block", posexplode("deltas").alias("slot", "drift")
        ).dropna()
        step_no = (shiftleft("block", self._BLOCK_BITS) + col("slot")).alias("step_no")
        return steps_df.select(
            "contract_no",
            step_no,
            col("drift").cast("long"),
            lit(0).cast("long").alias("floor"),
        )

    def _store(self, draft: Draft, changes_df: DataFrame) -> None:
        loans_df = changes_df.filter(col("block") == 0)
        overflow_blocks_df = changes_df.filter(col("block") != 0)
        summary_partitions = [
            partition
            for (partition,) in loans_df.select(explode("summary_parts"))
            .distinct()
            .collect()
        ]
        if summary_partitions and overflow_blocks_df.count():
            summaries_df = _placed(
                arrears.compact_segments(
                    self._segments(overflow_blocks_df), self._BLOCK_BITS
                ),
                self._summary_partition(),
            )
            summaries_df = summaries_df.withColumn(
                "block", shiftright("step_no", self._BLOCK_BITS)
            )
            upsert_changes(
                draft, self._SUMMARIES, ("contract_no", "block"), summaries_df
            )

        segments_df = self._segments(loans_df)
        if summary_partitions:
            summaries_df = narrowed_to(
                draft.read(self._SUMMARIES, summary_partitions), loans_df, "contract_no"
            )
            for block_bits in self._MERGED_BITS:
                summaries_df = arrears.compact_segments(summaries_df, block_bits)
            segments_df = segments_df.unionByName(summaries_df)
        loan_partitions_df = loans_df.select(
            "contract_no", array_max(PARTS).alias(PARTITION_COLUMN), PARTS
        )
        super()._store(
            draft, arrears.standing(segments_df).join(loan_partitions_df, "contract_no")
        )
