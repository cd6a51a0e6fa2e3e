"""Sort order and number formatting for displaying the standard reports.

Both are kept out of the reports themselves: sorting a large result requires a shuffle, and downstream jobs cannot use
formatted strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from lendlake.functions.text import format_spanish_number

_BY_MONTH = ("cal_year", "cal_month")

# The sort columns of each standard report; a leading minus means descending.
REPORT_SORT_ORDER = {
    "delinquency_by_segment": ("delinquency_rate",),
    "portfolio_by_dpd": ("dpd",),
    "vintage_delinquency": ("cohort_month", "age_months"),
    "dpd_monthly_trend": ("product_type", "product_name", *_BY_MONTH),
    "dpd_escalation": ("snapshot_on",),
    "product_margin_rank": ("margin_rank",),
    "channel_profitability": ("-txn_count",),
    "commission_growth": _BY_MONTH,
    "customer_ltv": ("segment", "-ltv"),
    "ticket_by_sector_weekday": ("weekday_no", "ticket_rank"),
    "rate_by_product_risk": ("product_name", "rate_rank"),
    "rfm_segments": ("-monetary",),
    "cohort_retention": ("cohort_year", "cohort_month", "month_offset"),
    "channel_usage_by_segment": ("-usage_pct",),
    "low_activity_borrowers": ("customer_sk",),
    "volume_growth_mom": _BY_MONTH,
    "disbursement_rolling_avg": _BY_MONTH,
    "payday_seasonality": _BY_MONTH,
    "new_customer_trend": _BY_MONTH,
    "quarterly_delinquency": ("cal_year", "cal_quarter"),
    "district_volume_rank": ("cal_year", "district_rank"),
}

# The columns that localized reports format as strings, with their decimal places.
LOCALIZED_DECIMAL_PLACES = {
    "portfolio_by_dpd": {"balance": 0},
    "cohort_retention": {"retention_pct": 2},
    "channel_usage_by_segment": {"usage_pct": 2},
    "volume_growth_mom": {"growth_pct": 2},
    "quarterly_delinquency": {"balance": 2, "change_pct": 2},
}


def format_report(name: str, df: DataFrame, localized: bool = False) -> DataFrame:
    """Sort a report for display. Corrected reports use their base report's settings; unknown reports are unchanged.

    :param localized: format the main metrics in Spanish number format. They then sort as strings, which puts
        ``9,50`` above ``12,00`` in the channel usage report.
    """
    name = name.removesuffix("_corrected")
    if localized:
        formatted_cols = {
            column: format_spanish_number(column, places)
            for column, places in LOCALIZED_DECIMAL_PLACES.get(name, {}).items()
        }
        df = df.withColumns(formatted_cols)
    sort_keys = [
        key for key in REPORT_SORT_ORDER.get(name, ()) if key.lstrip("-") in df.columns
    ]
    sort_cols = [
        desc(key[1:]) if key.startswith("-") else asc(key) for key in sort_keys
    ]
    return df.orderBy(*sort_cols) if sort_cols else df
