"""Load the merchant dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendlake.functions.text import format_business_id
from lendlake.loads.load import LoadContext, loading
from lendlake.operators.constraints import conform_to_schema
from lendlake.operators.ordering import number_rows
from lendlake.operators.picking import last_per_key
from lendlake.sources.warehouse import open_warehouse
from lendlake.tables import MERCHANTS

# Merchant IDs consist of this prefix and a number zero-padded to at least this many digits.
ID_PREFIX, ID_DIGITS = "COM", 4

# Default dimension member, referenced by transfers and other payments without a merchant.
NO_MERCHANT = {
    "merchant_sk": 1,
    "merchant_name": "No merchant",
    "sector": "N/A",
    "sector_group": "N/A",
    "merchant_size": "micro",
    "mdr": 0,
    "is_active": True,
}


def merchant_source_code(merchants: DataFrame) -> Column:
    """Return the merchant's natural key used by feeds. A rebuild moves it from ``merchant_id`` to ``source_id``."""
    return col("source_id" if "source_id" in merchants.columns else "merchant_id")


def rebuild_merchants(load: LoadContext, affiliations: DataFrame) -> None:
    """Overwrite the dimension with exactly one default member followed by each merchant's latest affiliation."""
    load.require_no_facts(MERCHANTS)
    with_source_id = affiliations.withColumn(
        "source_id", merchant_source_code(affiliations)
    )
    latest = last_per_key(
        with_source_id.filter(col("sector") != NO_MERCHANT["sector"]),
        ["source_id"],
        ["merchant_sk"],
    )
    numbered = number_rows(
        latest, ["merchant_sk"], "merchant_sk", start=NO_MERCHANT["merchant_sk"] + 1
    )
    default_member = load.spark.sql("VALUES (0)").select(
        *(lit(value).alias(name) for name, value in NO_MERCHANT.items())
    )
    merchants = numbered.unionByName(
        default_member, allowMissingColumns=True
    ).withColumn(
        "merchant_id", format_business_id(ID_PREFIX, col("merchant_sk") - 1, ID_DIGITS)
    )
    load.replace(MERCHANTS, conform_to_schema(merchants, MERCHANTS, "source_id"))


def merchant_dimension_build(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Rebuild the merchant dimension from ``source`` with one row per merchant, dense surrogate keys and new IDs."""
    with loading(spark, location) as load:
        rebuild_merchants(load, open_warehouse(spark, source, verify=True).merchants)
    return load.merchants.select(
        "merchant_sk", "merchant_id", "source_id", "merchant_name", "sector", "mdr"
    )
