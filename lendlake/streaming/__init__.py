"""Materialized views maintained incrementally from the feeds with Structured Streaming.

Streaming state is kept in Spark's RocksDB state store, where a micro-batch accesses only its own keys. Late data is
always accepted, so there is no watermark. Each view is a plain Parquet table partitioned by time, so a micro-batch
rewrites the partitions with recent activity and leaves unchanged historical partitions untouched.
"""

from lendlake.streaming.views import (
    ChannelHours,
    CustomerHistory,
    LoanArrears,
    PaymentStates,
    Reactivations,
)

LIVE_VIEWS = {
    view.name: view
    for view in (
        PaymentStates,
        ChannelHours,
        CustomerHistory,
        LoanArrears,
        Reactivations,
    )
}
