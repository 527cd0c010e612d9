"""Statistical audits that need no model: unusual charges, physicians and diagnoses."""

from fractions import Fraction

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.parsing import is_finite
from claimsift.functions.sql import map_lookup, is_in, literal
from claimsift.operators.lookups import Lookup
from claimsift.operators.quantiles import compute_grouped_quantiles
from claimsift.parallel import run_concurrently
from claimsift.schema import ALLOWED_VALUES, CHARGE, MAX_AGE, MIN_AGE
from claimsift.scratch import materialize

# Null unless the charges differ; floating-point error would otherwise give equal charges a tiny standard deviation.
_CHARGE_STDDEV = f"IF(min({CHARGE}) < max({CHARGE}), stddev_samp({CHARGE}), NULL)"


def find_charge_outliers(
    rows: DataFrame, iqr_multiplier: float = 1.5, z_threshold: float = 3
) -> DataFrame:
    """Return the rows whose charge is outside the department's IQR fences or is an outlier by overall z-score."""
    charges_df = rows.filter(is_finite(CHARGE)).select(
        "record_id", "department", CHARGE
    )
    quartiles_df = compute_grouped_quantiles(
        charges_df, ["department"], CHARGE, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    margin = f"{iqr_multiplier} * (q3 - q1)"
    fences_df = quartiles_df.select(
        "department",
        *aliased_columns(
            lower_fence=f"round(q1 - {margin}, 6)",
            upper_fence=f"round(q3 + {margin}, 6)",
        ),
    )
    overall_stats_df = charges_df.agg(
        *aliased_columns(mean=f"avg({CHARGE})", spread=_CHARGE_STDDEV)
    )
    fence_lookup, (mean, stddev) = run_concurrently(
        rows.sparkSession, lambda: Lookup.of(fences_df), overall_stats_df.first
    )
    z_score = f"try_divide({CHARGE} - {literal(mean)}, {literal(stddev)})"
    flagged_df = with_columns(
        fence_lookup.attach(charges_df, ["department"]),
        z_score=z_score,
        iqr_outlier=f"{CHARGE} < lower_fence OR {CHARGE} > upper_fence",
        z_outlier=f"(abs({z_score}) > {z_threshold}) IS TRUE",
    )
    return flagged_df.filter("iqr_outlier OR z_outlier")


def profile_physicians(rows: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Compute charge statistics per physician and department, and compare them with the department mean.

    A physician is abnormal if their mean exceeds the department's by more than ``z_threshold`` standard errors.
    """
    keys = ["physician_id", "department"]
    billed_df = rows.filter(
        f"physician_id IS NOT NULL AND department IS NOT NULL AND {CHARGE} > 0 AND {is_finite(CHARGE)}"
    )
    departments_df = billed_df.groupBy("department").agg(
        *aliased_columns(department_mean=f"avg({CHARGE})", spread=_CHARGE_STDDEV)
    )
    aggregations = aliased_columns(
        n_rows="count(*)",
        n_patients="count(DISTINCT patient_id)",
        mean_charge=f"avg({CHARGE})",
    )
    physicians_df = materialize(billed_df.groupBy(*keys).agg(*aggregations))
    # Materialize so that the tasks sorting the charges don't also hold the joins in memory.
    medians_df = materialize(
        compute_grouped_quantiles(
            billed_df,
            keys,
            CHARGE,
            {"median_charge": Fraction(1, 2)},
            sizes=physicians_df,
        )
    )
    joined_df = Lookup.of(departments_df).attach(
        physicians_df.join(medians_df, keys), ["department"], salt_by="physician_id"
    )
    return with_columns(
        joined_df,
        charge_ratio="mean_charge / department_mean",
        abnormal=f"(mean_charge - department_mean > {z_threshold} * spread / sqrt(n_rows)) IS TRUE",
    ).drop("spread")


def compute_diagnosis_lift(rows: DataFrame, rarity: float = 5) -> DataFrame:
    """Compare the row count per diagnosis, gender and age band with that expected if diagnosis were independent of both."""
    valid_df = rows.filter(
        f"diagnosis != '' AND {is_in('gender', ALLOWED_VALUES['gender'])} AND age >= {MIN_AGE} AND age <= {MAX_AGE}"
    )
    age_band = (
        "CASE WHEN age < 18 THEN 'child' WHEN age < 65 THEN 'adult' ELSE 'senior' END"
    )
    counts_df = materialize(
        valid_df.groupBy(
            "diagnosis", "gender", *aliased_columns(age_band=age_band)
        ).agg(*aliased_columns(n_rows="count(*)", first_record_id="min(record_id)"))
    )
    # There are six patient groups, so the collected sizes and each window partition below have at most six rows.
    patient_group = "concat(gender, ' ', age_band)"
    group_sizes = dict(
        counts_df.groupBy(*aliased_columns(patient_group=patient_group))
        .sum("n_rows")
        .collect()
    )
    diagnosis_count = "double(sum(n_rows) OVER (PARTITION BY diagnosis))"
    expected_count = f"try_divide({diagnosis_count} * {map_lookup(patient_group, group_sizes)}, {sum(group_sizes.values())})"
    return with_columns(counts_df, expected_rows=expected_count).select(
        "diagnosis",
        "gender",
        "age_band",
        "n_rows",
        "expected_rows",
        *aliased_columns(
            lift="n_rows / expected_rows", mismatch=f"expected_rows > {rarity} * n_rows"
        ),
        "first_record_id",
    )
