"""Seed reference data for bootstrapping a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lendlake import tables
from lendlake.operators.constraints import conform_to_schema
from lendlake.sources.warehouse import Warehouse

# The standard channels, with the cost per transaction in soles.
_CHANNELS_SQL = """
    VALUES (1, 'CH001', 'Android app', 'digital', 'Android', 0.02),
           (2, 'CH002', 'iOS app', 'digital', 'iOS', 0.02),
           (3, 'CH003', 'Web', 'digital', 'Web', 0.035),
           (4, 'CH004', 'QR payment', 'in_person', 'QR', 0.015),
           (5, 'CH005', 'Banking agent', 'in_person', 'Agent', 0.15),
           (6, 'CH006', 'USSD', 'mixed', 'USSD', 0.08)
    AS seed(channel_sk, channel_id, channel_name, channel_type, platform, unit_cost)
"""

# The loan states, with the regulatory category and provision rate for each range of days past due.
_LOAN_STATES_SQL = """
    VALUES (1, 'current', 'Up to date', 'normal', 0, 0, false, 0.01, false),
           (2, 'early_arrears', 'Early arrears', 'watch', 1, 30, true, 0.05, false),
           (3, 'mid_arrears', 'Mid arrears', 'substandard', 31, 60, true, 0.25, false),
           (4, 'severe_arrears', 'Severe arrears', 'doubtful', 61, 120, true, 0.60, false),
           (5, 'written_off', 'Written off', 'loss', 121, null, true, 1.00, true),
           (6, 'paid', 'Paid', null, 0, 0, false, 0.00, true),
           (7, 'refinanced', 'Refinanced', 'watch', 1, 30, true, 0.05, false)
    AS seed(state_sk, state_id, state_name, regulatory_category, dpd_min, dpd_max, needs_provision, provision_rate,
            is_final)
"""

# The standard products, with the term and annual rate of loans and the allowed amounts in soles.
_PRODUCTS_SQL = """
    VALUES (1, 'PRD001', 'Express loan 30d', 'loan', 'express', 30, 1.85, 100, 1000),
           (2, 'PRD002', 'Express loan 60d', 'loan', 'express', 60, 1.62, 200, 3000),
           (3, 'PRD003', 'Personal loan 6m', 'loan', 'personal', 180, 0.98, 500, 10000),
           (4, 'PRD004', 'Personal loan 12m', 'loan', 'personal', 360, 0.85, 1000, 20000),
           (5, 'PRD005', 'QR payment', 'payment', 'qr', null, null, 1, 5000),
           (6, 'PRD006', 'P2P transfer', 'transfer', 'p2p', null, null, 1, 10000),
           (7, 'PRD007', 'Top-up', 'top_up', 'digital', null, null, 10, 500),
           (8, 'PRD008', 'Bill payment', 'payment', 'bills', null, null, 20, 500)
    AS seed(product_sk, product_id, product_name, product_type, category, term_days, reference_rate, min_amount,
            max_amount)
"""

# The merchant sectors, with their standard merchant discount rate.
_SECTORS_SQL = """
    VALUES ('restaurant', 'food', 0.025),
           ('pharmacy', 'health', 0.015),
           ('grocery', 'food', 0.010),
           ('supermarket', 'retail', 0.008),
           ('clothing', 'retail', 0.020),
           ('electronics', 'technology', 0.018),
           ('transport', 'services', 0.012),
           ('education', 'services', 0.015),
           ('entertainment', 'leisure', 0.022),
           ('hardware', 'retail', 0.013)
    AS seed(sector, sector_group, mdr)
"""


def build_seed_warehouse(spark: SparkSession) -> Warehouse:
    """Build a warehouse containing only the standard channels, loan states and products."""
    seed_queries = {
        tables.CHANNELS: _CHANNELS_SQL,
        tables.LOAN_STATES: _LOAN_STATES_SQL,
        tables.PRODUCTS: _PRODUCTS_SQL,
    }
    return Warehouse.of_frames(
        {
            table.name: conform_to_schema(spark.sql(query), table)
            for table, query in seed_queries.items()
        }
    )


def get_sector_rates(spark: SparkSession) -> DataFrame:
    """Return the default ``sector_group`` and ``mdr`` per ``sector``, to join to merchants that have no rate yet."""
    return spark.sql(_SECTORS_SQL).selectExpr(
        "sector", "sector_group", "cast(mdr as decimal(5,4)) as mdr"
    )
