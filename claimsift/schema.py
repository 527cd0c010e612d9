"""The billing data model: columns, allowed values, model features and labels."""

from pyspark.sql import DataFrame

from claimsift.errors import InvalidInputError

CHARGE = "charge_amount_usd"
PAYMENT = "payment_amount_usd"

# The columns of a billing record, in file order.
BILLING_COLUMNS = (
    "patient_id",
    "gender",
    "age",
    "visit_date",
    "department",
    "physician_id",
    "diagnosis",
    "visit_type",
    "visit_reason",
    "appointment_id",
    "is_emergency",
    "insurance_id",
    "payer_name",
    "payer_type",
    "claim_status",
    CHARGE,
    PAYMENT,
    "admission_date",
    "discharge_date",
)

# Maps each column to its name in CSV headers and JSON reports.
CSV_COLUMN_NAMES = {
    column: column.replace("_usd", "_USD") for column in BILLING_COLUMNS
}

ID_COLUMNS = ("patient_id", "physician_id")
MEASURE_COLUMNS = ("age", CHARGE, PAYMENT)
DATE_COLUMNS = ("visit_date", "admission_date", "discharge_date")
FREE_TEXT_COLUMNS = ("diagnosis", "visit_reason", "payer_name")

# Allowed values for each categorical column.
ALLOWED_VALUES = {
    "gender": ("Male", "Female"),
    "visit_type": ("Inpatient", "Outpatient"),
    "department": ("Cardiology", "Orthopedics", "Pediatrics", "Neurology", "Oncology"),
    "payer_type": ("Government", "Insurance", "Self-pay"),
    "claim_status": ("Submitted", "Approved", "Denied", "Paid"),
    "is_emergency": ("Yes", "No"),
}
CATEGORY_COLUMNS = tuple(ALLOWED_VALUES)

MIN_AGE, MAX_AGE = 0, 120

# Appointment ids are reused, so claims need a composite key.
CLAIM_KEY = ("patient_id", "appointment_id")

# Raw fields that investigators use to identify the parties and claim behind a scored row.
IDENTITY_COLUMNS = (
    "patient_id",
    "appointment_id",
    "department",
    "diagnosis",
    "visit_type",
    "visit_reason",
    "claim_status",
    "payer_type",
    "payer_name",
    "is_emergency",
    "visit_date",
    "physician_id",
)

# Display name of each billing rule in reports.
RULE_LABELS = {
    "rule_1": "charge_zscore_gt3",
    "rule_2": "paid_claim_zero_payment",
    "rule_3": "paid_claim_low_payment_ratio",
    "rule_4": "denied_claim_with_payment",
}
RULES = tuple(RULE_LABELS)

# The score column of each forest track. Track C, the billing rules, has no score.
TRACK_SCORES = {"A": "score_a", "B": "score_b"}
FLAGS = ("flag_a", "flag_b", "flag_c")

# A row's tier is the number of tracks that flag it. Ordered by descending priority.
TIERS = (3, 2, 1, 0)


def require_columns(df: DataFrame, columns, input_name: str = "The input") -> None:
    """Raise ``InvalidInputError`` if ``df`` lacks any of ``columns``, listing all that are missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise InvalidInputError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )
