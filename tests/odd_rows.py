"""Small synthetic tables with frequent edge-case values and key skew: one key holds a third of the rows."""

import random
from datetime import date, datetime, timedelta

from claimsift.schema import ALLOWED_VALUES, IDENTITY_COLUMNS
from tests.support import VALID_VISIT, make_daily_row, make_extract_row

NAN, INFINITY = float("nan"), float("inf")

_DATES = [
    None,
    "",
    "1-2-2026",
    "05-02-2026",
    "29-02-2026",
    "29-2-2024",
    "1-1-0000",
    "5-10-1582",
]
_DATES += ["2026-02-01", "1-2-2026\n"]
_TEXTS = [None, "", "a", "A", "a ", "\u00e9", "e\u0301", "\uffff", "\U0001fa7a"]
_TEXTS += ['it\'s "odd",\n\\', "${x}", "Follow-up"]
_EDGE_CASE_TEXT_VALUES = {
    **{
        name: [None, "", allowed[0].upper(), allowed[0] + " ", *allowed * 3]
        for name, allowed in ALLOWED_VALUES.items()
    },
    **dict.fromkeys(
        ["diagnosis", "visit_reason", "payer_name", "insurance_id"], _TEXTS
    ),
    **dict.fromkeys(["visit_date", "admission_date", "discharge_date"], _DATES),
    "appointment_id": [
        None,
        "",
        "A00001",
        "A00002",
        "A1234",
        "a12345",
        "A12345\n",
        "A١٢٣٤٥",
    ],
}
_EDGE_CASE_NUMBERS = {
    "patient_id": [None, -1, 0, 2**63 - 1, *range(20)],
    "physician_id": [None, *range(6)],
    "age": [None, -1, 0, 17, 18, 64, 65, 120, 121],
    "charge_amount_usd": [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -0.0,
        -1e-6,
        -80.0,
        760.0,
        1e9,
    ],
    "payment_amount_usd": [None, NAN, INFINITY, 0.0, -0.0, -5.0, 210.0, 1e6],
}
_NUMBER_TEXTS = [None, "", " 7 ", "\t7", "+.5", "41.", "1.2e+02", "-0", "1e999"]
_NUMBER_TEXTS += ["NaN", "$5", "1,250", "120d", "0x10", "٣"]


def _sample_overrides(rng: random.Random, choices: dict, probability: float) -> dict:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < probability
    }


def billing_records(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(900):
        amounts = (
            {"charge_amount_usd": round(rng.lognormvariate(6.5, 1.5), 2)}
            if i % 3
            else {}
        )
        overrides = {
            **amounts,
            **_sample_overrides(
                rng,
                {**_EDGE_CASE_TEXT_VALUES, **_EDGE_CASE_NUMBERS},
                0.3 if i % 3 else 0.02,
            ),
        }
        # Arrival timestamps span the daylight saving time gap in the test time zone.
        delay = timedelta(minutes=37 * rng.randrange(40), microseconds=rng.randrange(2))
        received_at = datetime(2026, 3, 7, 20) + delay
        rows.append(
            make_daily_row(
                i * 7 - 50,
                rng.choice([1, 1, 2, 3]),
                received_at=received_at,
                **overrides,
            )
        )
    null_overrides = dict.fromkeys(["payment_amount_usd", "payer_type", "diagnosis"])
    singleton_rows = [
        make_daily_row(10_000, 9),
        make_daily_row(10_001, 10, **null_overrides),
    ]
    return [
        *rows,
        *singleton_rows,
        make_daily_row(10_002, 11),
        make_daily_row(10_003, 11),
    ]


def billing_extract(rng: random.Random) -> list[dict]:
    edge_cases = {
        **_EDGE_CASE_TEXT_VALUES,
        **dict.fromkeys(_EDGE_CASE_NUMBERS, _NUMBER_TEXTS),
    }
    rows = []
    for i in range(503):
        base_values = {
            "age": str(rng.randrange(100)),
            "charge_amount_usd": f"{rng.lognormvariate(7, 1):.2f}",
        }
        rows.append(
            make_extract_row(
                2**62 + 3 * i,
                **{**base_values, **_sample_overrides(rng, edge_cases, 0.12)},
            )
        )
    return rows


def past_predictions(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in range(701):
        anomaly_score = (
            rng.choice([0.3, 0.3, 0.4])
            if record_id % 40 == 0
            else round(rng.uniform(-0.2, 0.1), 2)
        )
        cluster_id = record_id if record_id % 150 == 0 else rng.choice([0, 0, 0, 1, -7])
        rows.append(
            {
                "record_id": record_id,
                "run_date": date(
                    2026, 1, 20 if record_id == 1 else rng.choice([1, 1, 2, 3])
                ),
                "age": rng.randrange(100),
                "payment_amount_usd": rng.choice([0.0, 50.0, 100.0, -3.0]),
                "charge_amount_usd": (
                    0.1
                    if cluster_id == -7
                    else rng.choice([100.0] * 30 + [-1e-6, 0.0, 9000.0])
                ),
                "is_emergency": rng.randrange(2),
                "claim_status_denied": rng.randrange(2),
                "claim_status_paid": rng.randrange(2),
                "cluster_id": cluster_id,
                "score_a": anomaly_score,
                "score_b": anomaly_score - rng.choice([0, 0, 0.1]),
            }
        )
    return rows


def past_identities(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in range(30, 760):
        visit = {
            **VALID_VISIT,
            **_sample_overrides(
                rng, {**_EDGE_CASE_TEXT_VALUES, **_EDGE_CASE_NUMBERS}, 0.66
            ),
        }
        rows += [
            {"record_id": record_id, **{name: visit[name] for name in IDENTITY_COLUMNS}}
        ] * rng.choice([1, 1, 2])
    return rows + rows[10:11] * 400


def drift_log(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        row = {
            "run_timestamp": datetime(2025, 1, 31, 2, 30)
            + timedelta(rng.randrange(60), microseconds=rng.randrange(2)),
            "reference_rows": 10,
            "batch_rows": rng.randrange(2),
            "column_name": rng.choice(["age", "age", " age", "", 'a,"b"\r\n']),
            "col_type": "numeric",
            "jsd_score": rng.choice([0.0, 1e-9, 1 / 3]),
            "psi_score": rng.choice([0.0, 0.1, 0.2]),
            "severity": "none",
            "drifted": rng.random() < 0.65,
            "overall_drift": True,
        }
        rows += [row] * rng.choice([1, 2])
    return rows


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    factories = (
        billing_records,
        billing_extract,
        past_predictions,
        past_identities,
        drift_log,
    )
    return {factory.__name__: factory(random.Random(seed)) for factory in factories}
