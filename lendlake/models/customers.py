"""Customer behavior models, based on successful payments across all versions of each customer.

The predictive models compute features as of two cutoff dates. They are trained on outcomes after the earlier cutoff
and tested on outcomes after the later one. To avoid leakage, features never use data after a row's own cutoff.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asinh,
    avg,
    col,
    create_map,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sinh,
    sqrt,
    when,
    zeroifnull,
)

from lendlake.functions.arithmetic import PRECISE_MONEY, ratio
from lendlake.functions.dates import REPORTING_DATE
from lendlake.models.learning import (
    TEST,
    TRAIN,
    load_or_fit_model,
    get_training_rows,
    with_probability,
)
from lendlake.operators.activity import rfm_by_customer
from lendlake.runtime import checkpoint
from lendlake.sources.warehouse import Source, Warehouse, open_warehouse

CHURN_CUTOFFS = (date(2024, 6, 30), date(2024, 9, 30))
CHURN_DAYS = 90
VALUE_CUTOFFS = (date(2023, 12, 31), date(2024, 6, 30))
VALUE_DAYS = 180

_LOOKBACK_DAYS = (30, 90, 180)
# Weight of the prior, in payments, when smoothing a customer's mean commission toward the typical commission.
_PRIOR_PAYMENT_COUNT = 3


def _histories(
    warehouse: Warehouse, cutoffs: tuple[date, date], horizon_days: int
) -> DataFrame:
    """Aggregate payments per customer and cutoff, both up to the cutoff and over the following ``horizon_days``.

    Customers with no payment on or before a cutoff are excluded for that cutoff.
    """
    train_age, test_age = (datediff(lit(cutoff), "cal_date") for cutoff in cutoffs)
    age_by_split = create_map(lit(TRAIN), train_age, lit(TEST), test_age)
    age = col("age")
    commission = col("commission")
    is_past = age >= 0
    # Maps each measure to its per-payment expression and aggregate function.
    measures = {
        "recency": (when(is_past, age), F.min),
        "tenure": (when(is_past, age), F.max),
        "txns": (is_past.cast("int"), F.sum),
        **{
            f"txns_{days}": (age.between(0, days - 1).cast("int"), F.sum)
            for days in _LOOKBACK_DAYS
        },
        "past_commission": (
            when(is_past, commission.cast("double")).otherwise(0),
            F.sum,
        ),
        "txns_ahead": ((~is_past).cast("int"), F.sum),
        "commission_ahead": (when(~is_past, commission), F.sum),
    }
    return (
        warehouse.dated(warehouse.successful_transactions, "cal_date")
        .select(
            "customer_sk",
            "commission",
            explode(age_by_split).alias("data_split", "age"),
        )
        .filter(age >= -horizon_days)
        .groupBy("customer_sk", "data_split")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (value, agg_func) in measures.items()
            )
        )
        .join(warehouse.customers.select("customer_sk", "customer_id"), "customer_sk")
        .groupBy("customer_id", "data_split")
        .agg(*(agg_func(name).alias(name) for name, (_, agg_func) in measures.items()))
        .filter(col("txns") > 0)
    )


def churn_model(
    spark: SparkSession,
    source: Source,
    cutoffs: tuple[date, date] = CHURN_CUTOFFS,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the probability that a customer who paid in the last 90 days makes no payment in the next 90."""
    examples = (
        _histories(open_warehouse(spark, source), cutoffs, CHURN_DAYS)
        .filter(col("recency") < CHURN_DAYS)
        .withColumn("label", (col("txns_ahead") == 0).cast("int"))
        .drop("past_commission", "commission_ahead")
    )
    count_columns = ("tenure", "txns", *(f"txns_{days}" for days in _LOOKBACK_DAYS))
    numeric_features = {
        "quiet_days": col("recency"),
        **{f"log_{name}": log1p(name) for name in count_columns},
    }
    scored = with_probability(examples, numeric_features, model_folder=model_folder)
    return scored.select("customer_id", "data_split", "label", "probability")


def _estimate_typical_commission(examples: DataFrame) -> float:
    """Estimate a typical training customer's commission per payment, averaging in log space to dampen outliers."""
    per_payment = greatest(ratio("past_commission", "txns"), lit(0))
    return (
        get_training_rows(examples).agg(expm1(avg(log1p(per_payment)))).first()[0]
        or 0.0
    )


def _commission_run_rate(typical_commission: float) -> Column:
    """Project a customer's commission over the forecast horizon from their recent payment rate."""
    observed_days = least(
        greatest(col("tenure") + 1, lit(min(_LOOKBACK_DAYS))), lit(180)
    )
    expected_payments = (col("txns_180") + 0.5) * VALUE_DAYS / observed_days
    smoothed_total = (
        greatest("past_commission", lit(0)) + _PRIOR_PAYMENT_COUNT * typical_commission
    )
    return expected_payments * smoothed_total / (col("txns") + _PRIOR_PAYMENT_COUNT)


def customer_value_model(
    spark: SparkSession,
    source: Source,
    cutoffs: tuple[date, date] = VALUE_CUTOFFS,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each customer's commission over the next 180 days, and return it alongside the actual commission.

    A linear regression predicts the ratio of actual commission to the customer's run rate. The target and features do
    not scale with customer size, so a very large customer neither dominates the fit nor is scored far outside the range
    of the others. The ratio is asinh-transformed, which is logarithmic for large values and handles zero and refunds.
    """
    examples = checkpoint(
        _histories(open_warehouse(spark, source), cutoffs, VALUE_DAYS)
    )
    features = {
        "log_recency": log1p("recency"),
        "quiet_years": col("recency") / 365,
        "log_tenure": log1p("tenure"),
        "uncertainty": 1 / sqrt("txns"),
        **{
            f"share_{days}": col(f"txns_{days}") / col("txns")
            for days in _LOOKBACK_DAYS
        },
    }
    actual = zeroifnull("commission_ahead").cast(PRECISE_MONEY)
    examples = examples.withColumns(
        {
            **features,
            "run_rate": _commission_run_rate(_estimate_typical_commission(examples)),
        }
    )
    target = asinh(ratio(actual, "run_rate"))
    training = (
        get_training_rows(examples)
        .filter(col("run_rate") > 0)
        .withColumn("label", target)
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(solver="normal", regParam=0.001),
    ]
    model = load_or_fit_model(
        stages, training, F.min("label") < F.max("label"), model_folder
    )
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", asinh(lit(1.0)))
    )
    return scored.select(
        "customer_id",
        "data_split",
        actual.alias("actual_commission"),
        (col("run_rate") * sinh("prediction")).alias("predicted_commission"),
    )


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORTING_DATE,
    tiers: int = 3,
    model_folder: str | None = None,
) -> DataFrame:
    """Cluster customers with k-means on recency, frequency and monetary value. Tier 1 has the highest mean spend."""
    warehouse = open_warehouse(spark, source)
    transactions = warehouse.dated(warehouse.successful_transactions, "cal_date")
    rfm = rfm_by_customer(transactions, warehouse.customers, as_of)
    features = {
        "quiet_days": col("recency").cast("double"),
        "log_frequency": log1p("frequency"),
        "log_monetary": log1p(greatest("monetary", lit(0))),
    }
    customers = checkpoint(rfm.withColumns(features))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=tiers, seed=1, maxIter=100, tol=5e-3),
    ]
    has_variance = greatest(*(F.min(feature) < F.max(feature) for feature in features))
    model = load_or_fit_model(stages, customers, has_variance, model_folder)
    if model is None:
        return customers.select(*rfm.columns, lit(1).alias("cluster_no"))
    clustered = model.transform(customers)
    spend_by_cluster = dict(
        clustered.groupBy("prediction").agg(avg("monetary")).collect()
    )
    ranked_clusters = sorted(spend_by_cluster, key=spend_by_cluster.get, reverse=True)
    cluster_no = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return clustered.select(*rfm.columns, cluster_no.alias("cluster_no"))
