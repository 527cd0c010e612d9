"""Detect duplicate claim submissions and track each claim's current state."""

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.parsing import finite_or_null
from claimsift.functions.sql import comma_separated, named_struct
from claimsift.operators.lookups import Lookup
from claimsift.schema import BILLING_COLUMNS, CHARGE, CLAIM_KEY, PAYMENT

CLAIM_KEY_NOT_NULL = " AND ".join(f"{column} IS NOT NULL" for column in CLAIM_KEY)

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint_submissions(rows: DataFrame) -> DataFrame:
    """Keep the rows with a non-null claim key and add a 128-bit fingerprint of all billing columns.

    Shuffles then carry 16 bytes instead of arbitrarily long notes. xxhash64 skips nulls, so a bitmask of the
    null columns is hashed too.
    """
    null_mask = " | ".join(
        f"IF({column} IS NULL, {1 << bit}, 0)"
        for bit, column in enumerate(BILLING_COLUMNS)
    )
    hash_exprs = {
        column: f"xxhash64('{column}', {null_mask}, {comma_separated(BILLING_COLUMNS)})"
        for column in FINGERPRINT_COLUMNS
    }
    return with_columns(rows.filter(CLAIM_KEY_NOT_NULL), **hash_exprs)


def find_duplicate_claims(rows: DataFrame) -> DataFrame:
    """Return one row per claim submitted more than once, with the count and total payment of its distinct versions."""
    version_columns = aliased_columns(
        is_paid="claim_status <=> 'Paid'",
        payment=f"coalesce({finite_or_null(PAYMENT)}, 0)",
    )
    versions_df = (
        fingerprint_submissions(rows)
        .groupBy(*CLAIM_KEY, *FINGERPRINT_COLUMNS, *version_columns)
        .agg(
            *aliased_columns(
                n="count(*)",
                record_id="min(record_id)",
                earliest="min(batch_date)",
                latest="max(batch_date)",
            )
        )
    )
    claims_df = versions_df.groupBy(*CLAIM_KEY).agg(
        *aliased_columns(
            n_rows="sum(n)",
            n_versions="count(*)",
            paid_versions="count_if(is_paid)",
            total_payment="sum(payment)",
            first_record_id="min(record_id)",
            first_batch="min(earliest)",
            last_batch="max(latest)",
        )
    )
    return claims_df.filter("n_rows > 1")


def get_first_submissions(rows: DataFrame) -> DataFrame:
    """Return each claim's earliest submission in ``rows`` as ``first``, along with its submission count."""
    first_expr = (
        f"min(struct(received_at, record_id, {comma_separated(FINGERPRINT_COLUMNS)}))"
    )
    return rows.groupBy(*CLAIM_KEY).agg(
        *aliased_columns(first=first_expr, n_rows="count(*)")
    )


def merge_first_submissions(firsts: DataFrame, stored_firsts: DataFrame) -> DataFrame:
    """Add each claim's earliest stored submission as ``known_first``, and set ``first`` to the earlier of the two."""
    earliest_stored_df = stored_firsts.groupBy(*CLAIM_KEY).agg(
        *aliased_columns(known_first="min(first)")
    )
    return with_columns(
        firsts.join(earliest_stored_df, list(CLAIM_KEY), "left"),
        first="least(first, known_first)",
    )


def resubmissions(
    rows: DataFrame, firsts: Lookup, sizes: DataFrame | None = None
) -> DataFrame:
    """Return all but the first submission of each claim in ``firsts``, with the seconds elapsed since the first.

    ``sizes`` optionally provides each duplicated claim's precomputed ``n_rows`` in ``rows``.
    """
    resubmissions_df = firsts.attach(rows, CLAIM_KEY, "inner", sizes=sizes).filter(
        "record_id != first.record_id"
    )
    return resubmissions_df.select(
        "record_id",
        *CLAIM_KEY,
        *aliased_columns(
            first_record_id="first.record_id",
            seconds_after="(received_at - first.received_at) DIV INTERVAL 1 SECOND",
            identical=" AND ".join(
                f"{column} = first.{column}" for column in FINGERPRINT_COLUMNS
            ),
        ),
    )


def claim_states(batches: DataFrame) -> DataFrame:
    """Return each claim's ``latest`` row and ``rows_per_batch``. Counting per batch makes merges idempotent."""
    row_struct = named_struct(
        batch_date="batch_date",
        received_at="received_at",
        record_id="record_id",
        claim_status="claim_status",
        **{column: finite_or_null(column) for column in (CHARGE, PAYMENT)},
    )
    keyed_df = batches.filter(CLAIM_KEY_NOT_NULL)
    per_batch_df = keyed_df.groupBy(*CLAIM_KEY, "batch_date").agg(
        *aliased_columns(latest=f"max({row_struct})", n="count(*)")
    )
    return per_batch_df.groupBy(*CLAIM_KEY).agg(
        *aliased_columns(
            latest="max(latest)",
            rows_per_batch="map_from_entries(collect_list(struct(batch_date, n)))",
        )
    )


def merge_claim_states(states: DataFrame) -> DataFrame:
    """Combine the few states stored for each claim by separate merges into a single state.

    Both fields are merged by taking the maximum, so merges are order-independent and idempotent. A batch
    must be merged in full; merge it again after late-arriving rows are added to it.
    """
    merge_max_expr = "(merged, next) -> map_zip_with(merged, next, (batch, before, now) -> greatest(before, now))"
    rows_per_batch = f"aggregate(collect_list(rows_per_batch), CAST(map() AS MAP<DATE, BIGINT>), {merge_max_expr})"
    return states.groupBy(*CLAIM_KEY).agg(
        *aliased_columns(latest="max(latest)", rows_per_batch=rows_per_batch)
    )


def flatten_claim_states(states: DataFrame) -> DataFrame:
    """Flatten the output of ``claim_states`` into top-level columns."""
    return states.select(
        *CLAIM_KEY,
        *(
            f"latest.{column}"
            for column in ("record_id", "batch_date", "claim_status", CHARGE, PAYMENT)
        ),
        *aliased_columns(
            first_batch="array_min(map_keys(rows_per_batch))",
            n_submissions="aggregate(map_values(rows_per_batch), 0L, (total, n) -> total + n)",
        ),
    )
