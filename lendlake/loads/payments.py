"""Load the transaction fact table from the payment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nvl2,
    size,
    struct,
    when,
    zeroifnull,
)

from lendlake.errors import LoadRejectedError
from lendlake.functions import all_matches, first_match
from lendlake.functions.dates import format_time
from lendlake.functions.payments import STATUSES, commission, failure_reason
from lendlake.loads.first_events import FLAGS, merge_flagged
from lendlake.loads.load import (
    LoadContext,
    get_default_member,
    loading,
    apply_fact_updates,
)
from lendlake.loads.merchants import merchant_source_code
from lendlake.operators.constraints import conform_to_schema, too_long
from lendlake.operators.joins import (
    broadcast_if_small,
    join_static_dimension,
    skew_aware_join,
    narrowed_to,
    semi_join,
)
from lendlake.operators.ordering import assign_surrogate_keys, number_rows
from lendlake.operators.picking import last_per_key, get_latest_messages
from lendlake.operators.timeline import Timeline
from lendlake.runtime import run_concurrently, create_small_df
from lendlake.sources.extracts import read_extract
from lendlake.sources.warehouse import Warehouse
from lendlake.tables import CHANNELS, MERCHANTS, PAYMENT_FEED, TRANSACTIONS

# Downstream databases store response times as signed 16-bit integers.
RESPONSE_MS_RANGE = (-32_768, 32_767)

# A loaded payment cannot be rejected when a correction overflows its commission, so restatements widen the column.
_COMMISSION_TYPE = "decimal(18,4)"
_QUARANTINE_TABLE = "quarantine/payments"
# History of every valid status seen by any job. All jobs read it, so results do not depend on job order.
_STATUS_HISTORY_TABLE = "feed/payment_statuses"
# Maps rejection reasons to replay outcomes, which name the data that the payment is still missing.
_RULE_OUTCOMES = {
    "missing_amount": "missing_value",
    "missing_status": "missing_value",
    "outside_calendar": "unknown_day",
    "no_customer_version": "unknown_customer",
}


def _get_merchants_by_code(warehouse: Warehouse) -> DataFrame:
    merchants = warehouse.merchants
    affiliations = merchants.select(
        merchant_source_code(merchants).alias("merchant_id"), "merchant_sk", "mdr"
    )
    return last_per_key(affiliations, ["merchant_id"], ["merchant_sk"])


def with_rule_violations(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Deduplicate the messages and add a ``broken_rules`` array, which is empty for valid messages."""
    customers = warehouse.customers.groupBy("customer_id").agg(
        F.max("customer_sk").alias("customer_sk")
    )
    messages = feed.distinct().withColumn("cal_date", col("occurred_at").cast("date"))
    messages = skew_aware_join(
        messages, customers, "customer_id", spread_by="message_id", skew_of=feed
    )
    messages = skew_aware_join(
        messages,
        _get_merchants_by_code(warehouse),
        "merchant_id",
        spread_by="message_id",
        skew_of=feed,
    )
    messages = join_static_dimension(
        messages, warehouse.calendar, "cal_date", "date_sk", how="left"
    )
    messages = join_static_dimension(
        messages, warehouse.channels, "channel_id", "channel_sk", how="left"
    )
    product_columns = ("product_sk", "min_amount", "max_amount")
    messages = join_static_dimension(
        messages, warehouse.products, "product_id", *product_columns, how="left"
    )
    rules = {
        "missing_time": isnull("occurred_at"),
        "outside_calendar": isnotnull("occurred_at") & isnull("date_sk"),
        "unknown_customer": isnull("customer_sk"),
        "unknown_product": isnull("product_sk"),
        "unknown_channel": isnull("channel_sk"),
        "unknown_merchant": isnotnull("merchant_id") & isnull("merchant_sk"),
        "missing_amount": isnull("amount"),
        "amount_out_of_range": (col("amount") < col("min_amount"))
        | (col("amount") > col("max_amount")),
        "bad_status": isnull("status") | ~col("status").isin(*STATUSES),
        "reason_too_long": expr(too_long(TRANSACTIONS.field("failure_reason"))),
        "response_overflow": ~col("response_ms").between(*RESPONSE_MS_RANGE),
    }
    return messages.select(*feed.columns, all_matches(rules).alias("broken_rules"))


def payment_feed_validation(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Stage valid payment messages, quarantine invalid ones, and return one row per rule violation."""
    with loading(spark, location, dry_run_from=source) as load:
        messages = with_rule_violations(load, read_extract(spark, source, PAYMENT_FEED))
        load.triage("payment_messages", messages, accepted=size("broken_rules") == 0)
    quarantined = load.draft.read("quarantine/payment_messages")
    return quarantined.select(
        "message_id", explode("broken_rules").alias("rule_name"), "txn_id"
    )


def _with_pricing(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Add commission and operating cost.

    Unknown channels use the default channel's key and cost. Unknown merchants and all transfers use the default
    merchant's key and rate.
    """
    default_channel = get_default_member(warehouse.channels, CHANNELS)
    default_merchant = get_default_member(warehouse.merchants, MERCHANTS)
    has_merchant = isnotnull("merchant_sk") & (col("product_type") != "transfer")
    mdr = when(has_merchant, col("mdr")).otherwise(default_merchant.mdr)
    return messages.withColumns(
        {
            "merchant_sk": when(has_merchant, col("merchant_sk")).otherwise(
                default_merchant.merchant_sk
            ),
            "channel_sk": coalesce("channel_sk", lit(default_channel.channel_sk)),
            "commission": commission("status", "amount", mdr),
            "operating_cost": zeroifnull(
                nvl2("channel_sk", "unit_cost", lit(default_channel.unit_cost))
            ),
        }
    )


def _validate_messages(
    warehouse: Warehouse, messages: DataFrame, feed: DataFrame
) -> DataFrame:
    """Look up surrogate keys and pricing, and set a rejection ``reason`` on messages that cannot be loaded."""
    timeline = Timeline(
        narrowed_to(warehouse.customers, feed, "customer_id"), warehouse.calendar_span()
    )
    messages = messages.withColumn("cal_date", col("occurred_at").cast("date"))
    messages = timeline.resolve(
        messages, "cal_date", "customer_sk", spread_by="message_id", skew_of=feed
    )
    messages = skew_aware_join(
        messages,
        _get_merchants_by_code(warehouse),
        "merchant_id",
        spread_by="message_id",
        skew_of=feed,
    )
    messages = join_static_dimension(
        messages, warehouse.calendar, "cal_date", "date_sk", how="left"
    )
    messages = join_static_dimension(
        messages,
        warehouse.products,
        "product_id",
        "product_sk",
        "product_type",
        how="left",
    )
    messages = join_static_dimension(
        messages,
        warehouse.channels,
        "channel_id",
        "channel_sk",
        "unit_cost",
        how="left",
    )
    rejection_rules = {
        "missing_amount": isnull("amount"),
        "missing_status": isnull("status"),
        "outside_calendar": isnull("date_sk"),
        "unknown_product": isnull("product_sk"),
        "no_customer_version": isnull("customer_sk"),
        "commission_overflow": col("commission")
        .try_cast(TRANSACTIONS.field("commission").type)
        .isNull(),
    }
    return _with_pricing(warehouse, messages).withColumn(
        "reason", first_match(rejection_rules)
    )


def _to_fact_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted payments, conformed to the fact table schema."""
    text_columns = {
        "failure_reason": failure_reason("status", "failure_reason"),
        "txn_time": format_time("occurred_at"),
    }
    return conform_to_schema(
        validated.filter(isnull("reason")).withColumns(text_columns), TRANSACTIONS
    )


def _filter_valid_statuses(feed: DataFrame) -> DataFrame:
    return feed.filter(col("status").isin(*STATUSES)).select(
        "message_id", "txn_id", "status", "failure_reason"
    )


def _record_statuses(load: LoadContext, feed: DataFrame) -> None:
    load.accumulate(_STATUS_HISTORY_TABLE, _filter_valid_statuses(feed), "message_id")


def _get_latest_statuses(load: LoadContext, payments: DataFrame) -> DataFrame:
    """Return the latest valid status message for each ``txn_id`` in ``payments``, across all batches."""
    return get_latest_messages(
        semi_join(
            _filter_valid_statuses(load.draft.read(_STATUS_HISTORY_TABLE)),
            payments,
            "txn_id",
        )
    )


def _with_latest_statuses(
    load: LoadContext, messages: DataFrame, feed: DataFrame
) -> DataFrame:
    """Override a payment's status if an earlier job recorded a valid message with a higher ``message_id``."""
    if _STATUS_HISTORY_TABLE not in load.draft.tables:
        return messages
    latest_statuses = _get_latest_statuses(load, feed).select(
        "txn_id", struct("*").alias("known")
    )
    is_superseded = col("known.message_id") > col("message_id")
    status_columns = ("status", "failure_reason")
    overrides = {
        name: when(is_superseded, col("known")[name]).otherwise(col(name))
        for name in status_columns
    }
    return (
        messages.join(latest_statuses, "txn_id", "left")
        .withColumns(overrides)
        .drop("known")
    )


def _with_quarantined_payments(load: LoadContext, feed: DataFrame) -> DataFrame:
    """Union the feed with previously quarantined payments, whose customer or date may have been loaded since."""
    return (
        feed.unionByName(load.draft.read(_QUARANTINE_TABLE).drop("reason"))
        if _QUARANTINE_TABLE in load.draft.tables
        else feed
    )


def _validate_new_payments(load: LoadContext, feed: DataFrame) -> DataFrame:
    """Validate the latest message of each payment that is not yet in the fact table."""
    messages = _with_latest_statuses(load, get_latest_messages(feed), feed)
    existing_ids = narrowed_to(
        load.transactions.select("txn_id"), feed, "txn_id"
    ).distinct()
    return _validate_messages(
        load, messages.join(existing_ids, "txn_id", "left_anti"), feed
    )


def _assign_transaction_keys(
    load: LoadContext, feed: DataFrame, first_key: int
) -> DataFrame:
    validated = _validate_new_payments(load, feed)
    keyed, _ = run_concurrently(
        load.spark,
        lambda: assign_surrogate_keys(
            validated, "txn_sk", start=first_key, where=isnull("reason")
        ),
        lambda: _record_statuses(load, feed),
    )
    return keyed


def _store(
    load: LoadContext,
    keyed: DataFrame,
    first_key: int,
    updates: DataFrame | None = None,
) -> DataFrame:
    """Quarantine rejected payments, write accepted ones along with any ``updates``, and return the inserted rows."""
    inserts, is_new = _to_fact_rows(keyed), col("txn_sk") >= first_key
    load.require_values(TRANSACTIONS, is_new)
    if updates is not None:
        inserts, updates = apply_fact_updates(
            inserts, TRANSACTIONS, updates
        ), updates.filter(~is_new)
    rejected = keyed.filter(isnotnull("reason")).select(
        *(field.name for field in PAYMENT_FEED.fields), "reason"
    )
    written, _ = run_concurrently(
        load.spark,
        lambda: merge_flagged(load, TRANSACTIONS, inserts, updates),
        lambda: load.draft.replace(_QUARANTINE_TABLE, rejected),
    )
    return written.filter(is_new)


def replay_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Retry all quarantined payments and load those that now match the dimensions into the fact table.

    Loaded payments get surrogate keys in ``message_id`` order. The rest stay quarantined with an up-to-date reason.
    Returns each payment with its ``outcome``: ``loaded``, along with its stored values, or why it is still rejected.
    """
    with loading(spark, location) as load:
        quarantined = _with_quarantined_payments(
            load, create_small_df(spark, [], PAYMENT_FEED.schema)
        )
        first_key = load.next_key(TRANSACTIONS)
        accepted_first = [isnotnull("reason"), "message_id"]
        inserted = _store(
            load,
            number_rows(
                _validate_new_payments(load, quarantined),
                accepted_first,
                "txn_sk",
                first_key,
            ),
            first_key,
        )
    outcomes = load.draft.read(_QUARANTINE_TABLE).select(
        "txn_id", col("reason").alias("outcome")
    )
    stored = inserted.select(
        "txn_id", "date_sk", "customer_sk", "amount", "commission", FLAGS[TRANSACTIONS]
    )
    return (
        quarantined.select("txn_id", "message_id")
        .join(outcomes.replace(_RULE_OUTCOMES, subset="outcome"), "txn_id", "left")
        .fillna({"outcome": "loaded"})
        .join(stored, "txn_id", "left")
        .withColumn(
            "commission", col("commission").cast(TRANSACTIONS.field("commission").type)
        )
    )


def transaction_fact_load(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Append the feed's new payments to the transaction fact table, with their keys, commission, cost and margin.

    Existing rows are unchanged, except that ``is_first_txn`` is backfilled where missing and reassigned where needed.
    """
    with loading(spark, location, dry_run_from=source) as load:
        feed = _with_quarantined_payments(
            load, read_extract(spark, source, PAYMENT_FEED)
        )
        first_key = load.next_key(TRANSACTIONS)
        inserted = _store(
            load, _assign_transaction_keys(load, feed, first_key), first_key
        )
    return inserted.select(
        "txn_id",
        *(field.name for field in TRANSACTIONS.foreign_keys),
        "amount",
        "status",
        "txn_time",
        "failure_reason",
        "commission",
        "operating_cost",
        "margin",
    )


def _find_stale_transactions(
    transactions: DataFrame, statuses: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return transactions whose status differs from the latest one. Only those present in the feed are shuffled."""
    existing = transactions.select(
        "txn_sk", "date_sk", "txn_id", "merchant_sk", "amount", "status"
    )
    return skew_aware_join(
        narrowed_to(existing, feed, "txn_id").withColumnRenamed("status", "old_status"),
        statuses,
        "txn_id",
        where=col("status") != col("old_status"),
        how="inner",
        spread_by="txn_sk",
        skew_of=existing,
    )


def _build_restatements(warehouse: Warehouse, stale: DataFrame) -> DataFrame:
    rates = warehouse.merchants.select("merchant_sk", "mdr")
    return skew_aware_join(
        stale, rates, "merchant_sk", spread_by="txn_sk", skew_of=warehouse.transactions
    ).select(
        "txn_sk",
        "date_sk",
        "message_id",
        "old_status",
        "status",
        failure_reason("status", "failure_reason").alias("failure_reason"),
        commission("status", "amount", "mdr")
        .cast(_COMMISSION_TYPE)
        .alias("commission"),
    )


def _restate_statuses(
    load: LoadContext, transactions: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the updates that set the feed's payments to their latest status, and write them to an audit table."""
    stale = _find_stale_transactions(
        transactions, _get_latest_statuses(load, feed), feed
    )
    return load.audit("restated_transactions", _build_restatements(load, stale)).drop(
        "message_id", "old_status"
    )


def load_payments(load: LoadContext, feed: DataFrame) -> None:
    """Append new payments and update the status of all incoming and retried ones.

    Statuses and flags are resolved before writing, so each affected date partition is written only once.
    """
    feed = _with_quarantined_payments(load, feed)
    first_key = load.next_key(TRANSACTIONS)
    keyed = _assign_transaction_keys(load, feed, first_key)
    updates = _restate_statuses(
        load,
        load.transactions.unionByName(_to_fact_rows(keyed), allowMissingColumns=True),
        feed,
    )
    _store(load, keyed, first_key, None if updates.isEmpty() else updates)


def transaction_status_merge(
    spark: SparkSession, source: str, location: str | None = None, recheck: bool = True
) -> DataFrame:
    """Restate status, commission and margin of existing transactions from the feed, and return the full fact table.

    Each payment uses its valid message with the highest ``message_id``, regardless of which batch or job ingested it.

    :param recheck: publish only if merging the same messages into the rewritten partitions again would be a no-op.
    """
    feed = read_extract(spark, source, PAYMENT_FEED)
    with loading(spark, location, dry_run_from=source) as load:
        _record_statuses(load, feed)
        updates = _restate_statuses(load, load.transactions, feed)
        load.update(TRANSACTIONS, updates)
        if recheck:
            rewritten = load.rows_in(
                TRANSACTIONS, load.partitions_of(TRANSACTIONS, updates)
            )
            if not _find_stale_transactions(
                rewritten, _get_latest_statuses(load, feed), feed
            ).isEmpty():
                raise LoadRejectedError(
                    "Merging the payment messages again would restate further transactions."
                )
    updated_keys = updates.select("txn_sk", lit(True).alias("was_updated"))
    return load.transactions.join(
        broadcast_if_small(updated_keys), "txn_sk", "left"
    ).select(
        "txn_sk",
        "txn_id",
        "status",
        "failure_reason",
        col("commission").cast(_COMMISSION_TYPE),
        col("margin").cast(_COMMISSION_TYPE),
        isnotnull("was_updated").alias("was_updated"),
    )
