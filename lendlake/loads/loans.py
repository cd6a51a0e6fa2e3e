"""Load the loan fact table from contracts and arrears movements."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from lendlake.errors import LoadRejectedError
from lendlake.functions import first_match
from lendlake.functions.credit import WRITTEN_OFF
from lendlake.functions.dates import REPORTING_DATE, date_key
from lendlake.functions.text import format_business_id
from lendlake.loads.first_events import FLAGS, merge_flagged
from lendlake.loads.load import LoadContext, get_default_member, loading
from lendlake.operators.constraints import conform_to_schema
from lendlake.operators.joins import (
    join_static_dimension,
    skew_aware_join,
    narrowed_to,
    filter_new_rows,
    semi_join,
)
from lendlake.operators.loans import (
    build_snapshots,
    invalid_term_conditions,
    with_terms,
)
from lendlake.operators.ordering import assign_surrogate_keys
from lendlake.operators.timeline import Timeline
from lendlake.runtime import run_concurrently
from lendlake.sources.extracts import read_extract
from lendlake.sources.warehouse import Warehouse
from lendlake.tables import ARREARS_FEED, CHANNELS, LOAN_CONTRACTS, LOANS

# A loan id is this prefix plus the contract number, padded to at least this many digits.
ID_PREFIX, ID_DIGITS = "PREST", 6

# Amounts derived from the maximum allowed principal overflow the source column types, so loads store wider decimals.
_LOADED_LOANS = LOANS.widened(
    balance="decimal(18,2)",
    overdue="decimal(18,2)",
    accrued_interest="decimal(18,4)",
    installment="decimal(18,2)",
)

# Incremental load state: all accepted contracts, those whose loans may still change, and rejected ones awaiting retry.
_ACCEPTED_CONTRACTS_TABLE = "feed/accepted_contracts"
_OPEN_CONTRACTS_TABLE = "feed/unsettled_contracts"
_PENDING_CONTRACTS_TABLE = "feed/waiting_contracts"
_ORPHAN_MOVEMENTS_TABLE = "quarantine/arrears_movements"


def _loan_id() -> Column:
    return format_business_id(ID_PREFIX, "contract_no", ID_DIGITS)


def validate_contracts(warehouse: Warehouse, raw_contracts: DataFrame) -> DataFrame:
    """Deduplicate contracts and add their loan id, surrogate keys, terms and a rejection ``reason`` if invalid."""
    timeline = Timeline(
        narrowed_to(warehouse.customers, raw_contracts, "customer_id"),
        warehouse.calendar_span(),
    )
    calendar = warehouse.calendar.withColumnsRenamed(
        {"cal_date": "disbursed_on", "date_sk": "disbursed_date_sk"}
    )
    contracts = raw_contracts.fillna({"is_refinanced": False}).distinct()
    contracts = timeline.resolve(
        contracts,
        "disbursed_on",
        "customer_sk",
        spread_by="contract_no",
        skew_of=raw_contracts,
    )
    contracts = join_static_dimension(
        contracts, warehouse.products, "product_id", "product_sk", how="left"
    )
    contracts = join_static_dimension(
        contracts, warehouse.channels, "channel_id", "channel_sk", how="left"
    )
    contracts = join_static_dimension(
        contracts, calendar, "disbursed_on", "disbursed_date_sk", how="left"
    )
    rejection_rules = invalid_term_conditions() | {
        "outside_calendar": isnull("disbursed_date_sk"),
        "no_customer_version": isnull("customer_sk"),
        "unknown_product": isnull("product_sk"),
    }
    return with_terms(contracts).withColumns(
        {
            "loan_id": _loan_id(),
            "channel_sk": coalesce(
                "channel_sk",
                lit(get_default_member(warehouse.channels, CHANNELS).channel_sk),
            ),
            "reason": first_match(rejection_rules),
        }
    )


def _ingest_contracts(load: LoadContext, raw_contracts: DataFrame) -> DataFrame:
    """Stage valid contracts, quarantine invalid ones, and return both."""
    return load.triage(
        "loan_contracts",
        validate_contracts(load, raw_contracts),
        accepted=isnull("reason"),
    )


def loan_contract_intake(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Ingest loan contracts: format their ids, resolve surrogate keys as of disbursement and compute their terms."""
    with loading(spark, location, dry_run_from=source) as load:
        contracts = _ingest_contracts(load, read_extract(spark, source, LOAN_CONTRACTS))
    return contracts.select(
        "contract_no",
        "loan_id",
        "customer_sk",
        "product_sk",
        "channel_sk",
        "installments_total",
        "maturity_date",
        "installment",
        isnull("reason").alias("is_accepted"),
    )


def _quarantine_orphan_movements(
    load: LoadContext, movements: DataFrame, contracts: DataFrame
) -> None:
    """Quarantine movements that have no matching contract."""
    contract_keys = narrowed_to(
        contracts.select("contract_no"), movements, "contract_no"
    ).distinct()
    distinct_movements = movements.distinct()
    orphans = skew_aware_join(
        distinct_movements,
        contract_keys,
        "contract_no",
        spread_by="movement_id",
        skew_of=movements,
        how="left_anti",
    )
    load.draft.replace(
        _ORPHAN_MOVEMENTS_TABLE, orphans.withColumn("reason", lit("unknown_contract"))
    )


def loan_snapshot_build(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    horizon: date = REPORTING_DATE,
) -> DataFrame:
    """Replace ``staging/loan_snapshots`` with each usable contract's 30-day snapshots up to ``horizon``."""
    raw_contracts = read_extract(spark, source, LOAN_CONTRACTS)
    movements = read_extract(spark, source, ARREARS_FEED)
    contracts = raw_contracts.distinct().withColumn(
        "reason", first_match(invalid_term_conditions())
    )
    snapshots = build_snapshots(
        with_terms(contracts.filter(isnull("reason"))), movements, horizon
    ).select(
        "contract_no",
        "step_no",
        "snapshot_on",
        "dpd",
        "state_id",
        "installment",
        "balance",
        "overdue",
        "accrued_interest",
        "installments_paid",
        "installments_overdue",
    )
    with loading(spark, location, dry_run_from=source) as load:
        stored_snapshots, *_ = run_concurrently(
            spark,
            lambda: load.draft.replace("staging/loan_snapshots", snapshots),
            lambda: load.quarantine(
                "loan_terms", contracts.filter(isnotnull("reason"))
            ),
            lambda: _quarantine_orphan_movements(load, movements, raw_contracts),
        )
    return stored_snapshots


def _to_fact_rows(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Conform snapshots to the fact schema, without the surrogate key.

    An unknown date or state produces a null foreign key, which fails validation.
    """
    calendar = warehouse.calendar.withColumnRenamed("cal_date", "snapshot_on")
    df = join_static_dimension(
        snapshots, calendar, "snapshot_on", "date_sk", how="left"
    )
    df = join_static_dimension(
        df, warehouse.loan_states, "state_id", "state_sk", how="left"
    )
    return conform_to_schema(
        df.withColumn("is_written_off", col("state_id") == WRITTEN_OFF), _LOADED_LOANS
    ).drop(LOANS.key)


def _validate_pending_contracts(
    load: LoadContext, raw_contracts: DataFrame
) -> DataFrame:
    """Validate new and previously rejected contracts, and return those accepted in this run."""
    if _PENDING_CONTRACTS_TABLE in load.draft.tables:
        raw_contracts = raw_contracts.unionByName(
            load.draft.read(_PENDING_CONTRACTS_TABLE).select(raw_contracts.columns)
        )
    _ingest_contracts(
        load, load.unseen(raw_contracts, LOAN_CONTRACTS.key, _ACCEPTED_CONTRACTS_TABLE)
    )
    load.draft.tables[_PENDING_CONTRACTS_TABLE] = load.draft.stored(
        "quarantine/loan_contracts"
    )
    return load.draft.read("staging/loan_contracts")


def _get_contracts_to_recompute(
    load: LoadContext, new_movements: DataFrame
) -> DataFrame:
    """Return previously loaded contracts whose snapshots can change: those still open or with new movements."""
    open_contracts = load.draft.read(_OPEN_CONTRACTS_TABLE)
    closed_loans = join_static_dimension(
        load.loans, load.loan_states.filter("is_final"), "state_sk"
    )
    affected_contracts = semi_join(
        load.draft.read(_ACCEPTED_CONTRACTS_TABLE), new_movements, LOAN_CONTRACTS.key
    )
    return (
        filter_new_rows(open_contracts, closed_loans, "loan_id")
        .unionByName(affected_contracts)
        .distinct()
    )


def sync_loan_fact(
    load: LoadContext, contracts: DataFrame, movements: DataFrame, horizon: date
) -> DataFrame:
    """Reconcile the stored snapshots of the accepted ``contracts`` with those derived from their movements.

    Unchanged snapshots keep their rows and surrogate keys, so the load is idempotent and a late-arriving correction
    replaces only the snapshots it affects. ``customer_sk`` is excluded from the comparison because a repair may have
    reassigned it since. Returns the inserted snapshots.
    """
    expected = _to_fact_rows(load, build_snapshots(contracts, movements, horizon))
    loan_ids = contracts.select("loan_id")
    candidates = narrowed_to(load.loans, loan_ids, "loan_id")
    existing = skew_aware_join(
        candidates,
        loan_ids,
        "loan_id",
        spread_by=LOANS.key,
        skew_of=load.loans,
        how="left_semi",
    )
    compare_columns = [name for name in expected.columns if name != "customer_sk"]
    is_missing = isnull("_stored")
    is_stale = isnull("_is_wanted")
    diff = (
        expected.withColumn("_is_wanted", lit(True))
        .join(
            existing.select(
                struct(LOANS.key, "customer_sk").alias("_stored"), *compare_columns
            ),
            compare_columns,
            "full",
        )
        .filter(is_missing | is_stale)
    )
    first_key = load.next_key(LOANS)
    keyed_diff = assign_surrogate_keys(
        diff, LOANS.key, start=first_key, where=is_missing
    )
    stale_rows = keyed_diff.filter(is_stale).select("_stored.*", "date_sk")
    stale_count, past_horizon_count = stale_rows.agg(
        count("*"), count_if(col("date_sk") > date_key(lit(horizon)))
    ).first()
    if past_horizon_count:
        raise LoadRejectedError(
            f"Snapshots after {horizon} are already stored; loading up to that day would remove them."
        )
    new_rows = conform_to_schema(keyed_diff.filter(is_missing), _LOADED_LOANS)
    is_new = col(LOANS.key) >= first_key
    load.require_values(LOANS, is_new)
    return merge_flagged(
        load, LOANS, new_rows, removed=stale_rows if stale_count else None
    ).filter(is_new)


def load_loans(
    load: LoadContext, contracts: DataFrame, movements: DataFrame, horizon: date
) -> DataFrame:
    """Incrementally load a batch of contracts and movements into the loan fact, and return the inserted snapshots.

    A snapshot depends on the full history of its loan, so input batches are retained. Only loans that can still change
    are recomputed; settled contracts and their movements are neither revalidated nor shuffled.
    """
    accepted_contracts, all_movements = run_concurrently(
        load.spark,
        lambda: _validate_pending_contracts(load, contracts),
        lambda: load.accumulate(ARREARS_FEED.path, movements, ARREARS_FEED.key),
    )
    if _OPEN_CONTRACTS_TABLE in load.draft.tables:
        load.draft.replace(
            _OPEN_CONTRACTS_TABLE,
            accepted_contracts.unionByName(
                _get_contracts_to_recompute(load, movements)
            ),
        )
        movements = movements.unionByName(
            load.draft.read(_ORPHAN_MOVEMENTS_TABLE).drop("reason")
        )
    else:
        load.draft.tables[_OPEN_CONTRACTS_TABLE] = load.draft.stored(
            "staging/loan_contracts"
        )
    open_contracts = load.draft.read(_OPEN_CONTRACTS_TABLE)

    def update_state_tables() -> None:
        known_contracts = load.accumulate(
            _ACCEPTED_CONTRACTS_TABLE, accepted_contracts, LOAN_CONTRACTS.key
        ).unionByName(load.draft.read(_PENDING_CONTRACTS_TABLE))
        _quarantine_orphan_movements(load, movements, known_contracts)

    relevant_movements = narrowed_to(all_movements, open_contracts, LOAN_CONTRACTS.key)
    new_snapshots, _ = run_concurrently(
        load.spark,
        lambda: sync_loan_fact(load, open_contracts, relevant_movements, horizon),
        update_state_tables,
    )
    return new_snapshots


def loan_fact_load(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    horizon: date = REPORTING_DATE,
) -> DataFrame:
    """Load the snapshots of incoming loans into the loan fact with their surrogate keys, replacing stale ones."""
    contracts = read_extract(spark, source, LOAN_CONTRACTS)
    movements = read_extract(spark, source, ARREARS_FEED)
    with loading(spark, location, dry_run_from=source) as load:
        new_snapshots = load_loans(load, contracts, movements, horizon)
    return new_snapshots.drop(LOANS.key, FLAGS[LOANS])
