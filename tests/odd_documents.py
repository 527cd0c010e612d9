"""Synthetic edge-case CSV files, reports and model replies. Many are intentionally malformed."""

import json
from datetime import datetime

from claimsift.sources.reports import TIER_KEYS
from tests.plain_python import HEADER
from tests.support import make_file_row, make_raw_visit


def make_csv_line(**overrides) -> str:
    return ",".join(value or "" for value in make_raw_visit(**overrides).values())


def csv_file(*lines: str, header: str = ",".join(HEADER), line_end: str = "\n") -> str:
    return line_end.join([header, *lines, ""])


def _reverse_columns(line: str) -> str:
    return ",".join(reversed(line.split(",")))


_CSV_TEXTS = {
    "plain.csv": csv_file(make_csv_line(), make_csv_line()),
    "Windows.CSV": "\ufeff"
    + csv_file(
        make_csv_line(),
        "",
        make_csv_line(visit_reason='"one\r\n\r\ntwo"'),
        line_end="\r\n",
    ),
    "no line end+.csv": csv_file(make_csv_line(discharge_date='"2-2-2026"')).rstrip(
        "\n"
    ),
    "reordered.csv": csv_file(
        _reverse_columns(make_csv_line()), header=_reverse_columns(",".join(HEADER))
    ),
    "quoted_header.csv": "\n"
    + csv_file(make_csv_line(), header=",".join(f'"{name}"' for name in HEADER)),
    "extra.csv": csv_file(
        make_csv_line() + ",x,130,y,z",
        header=",".join([*HEADER, "ward", "age", "ward", ""]),
    ),
    "quotes.csv": csv_file(
        make_csv_line(visit_reason='"says ""fine"", then, falls"'),
        make_csv_line(visit_reason='5" cut', diagnosis='back\\"slash'),
        make_csv_line(visit_reason='"ends in \\"', diagnosis='"closed"early'),
        make_csv_line(visit_reason=' "not quoted"', diagnosis='""""'),
        make_csv_line(visit_reason='"' + 'long ""note"",\n' * 4000 + '"'),
    ),
    "markers.csv": csv_file(
        make_csv_line(diagnosis="b", payer_name="NULL", insurance_id="n/a", age="NaN"),
        make_csv_line(
            diagnosis="a", payer_name='""', visit_date="2026-02-03", patient_id="7.5"
        ),
        make_csv_line(
            diagnosis='"NA"',
            payer_name="None",
            visit_reason=" NA",
            physician_id="9007199254740993.0",
        ),
    ),
    "short.csv": csv_file(make_csv_line(), "7002,Male", ",", '""'),
    "one_bad_row.csv": csv_file(
        make_csv_line(), make_csv_line(age="200", gender="?"), make_csv_line(age="x")
    ),
    "spaces_only.csv": csv_file(make_csv_line(), "  "),
    "overlong.csv": csv_file(make_csv_line(), make_csv_line() + ","),
    "unclosed.csv": csv_file(
        make_csv_line(visit_reason='"never closed""'), make_csv_line()
    ),
    "missing.csv": csv_file("1,2", header="patient_id,charge_amount_usd"),
    "header_only.csv": csv_file(),
    "blank.csv": "\r\n\n",
    "nothing.csv": "",
    "A.csv.bak": csv_file(make_csv_line()),
}
BILLING_FILES = [make_file_row(name, text) for name, text in _CSV_TEXTS.items()]

FULL_CASE = {
    "record_index": 4,
    "score_A": 0.0004,
    "score_B": -0.25,
    "charge_z_score": 3,
    "cluster": 2,
    "charge_amount_USD": 1234.5,
    "payment_amount_USD": 506.145,
    "age": 61,
    "rules_triggered": ["charge_zscore_gt3", "paid_claim_low_payment_ratio"],
    "patient_id": 7001,
    "department": "Oncology",
    "diagnosis": 'NaN, "NaN" \\',
    "visit_type": "Inpatient",
    "is_emergency": "Yes",
    "claim_status": "Paid",
    "payer_name": "Example Mutual",
    "payer_type": "Insurance",
}


def report_text(run_id, **overrides) -> str:
    summary = {key: {3: 1, 2: 2, 1: 3, 0: 54}[tier] for tier, key in TIER_KEYS.items()}
    report = {
        "run_id": run_id,
        "run_date": "2026-02-01",
        "batch_info": {"total_records": 60, "source": "site.csv"},
        "anomaly_summary": {**summary, "overall_anomaly_rate_pct": 10},
        "rule_breakdown": {"charge_zscore_gt3": 1},
        "tier_3_cases": [FULL_CASE],
        "tier_2_summary": {
            "count": 2,
            "avg_charge_USD": 900,
            "top_departments": ["Oncology"],
        },
    }
    return json.dumps({**report, **overrides}, indent=2)


_WRONG_TYPES_CASE = {
    "patient_id": "7001",
    "cluster": 1.0,
    "score_A": "0.1",
    "score_B": True,
    "department": 5,
}
REPORT_FILES = [
    make_file_row("full.json", report_text("full")),
    make_file_row(
        "nan.json",
        report_text("nan", tier_3_cases=[{**FULL_CASE, "score_A": float("nan")}] * 2),
        1,
    ),
    make_file_row("copy_b.json", report_text("copied", tier_3_cases=[]), 2),
    make_file_row("copy_a.json", report_text("copied"), 2),
    make_file_row("copy_c.json", report_text("copied"), 1),
    make_file_row(
        "wrong_types.json",
        report_text("wrong", run_date=5, batch_info=[], tier_2_summary={"count": "2"}),
        3,
    ),
    make_file_row(
        "odd.json",
        report_text(
            "odd",
            tier_3_cases=[None, _WRONG_TYPES_CASE, 7, {"rules_triggered": [1, "r"]}],
        ),
        4,
    ),
    make_file_row(
        "bare.json",
        ' {"run_id": "x", "run_id": "bare", "anomaly_summary": {"new": 1}, "tier_3_cases": {}} ',
        5,
    ),
    make_file_row(
        "late_summary.json",
        report_text("late", anomaly_summary={}, rule_breakdown={}),
        8,
    ),
    make_file_row("cut_off.json", report_text("cut")[:-2], 9),
    make_file_row("trailing.json", report_text("trailing") + " {}", 9),
    make_file_row("bottomless.json", '{"run_id": "deep", "extra": ' + "[" * 100_000, 9),
    make_file_row("infinite.json", report_text("infinite", extra=float("inf")), 9),
    make_file_row("list.json", f"[{report_text('list')}]", 9),
    make_file_row("numbered.json", report_text(17), 9),
    make_file_row("empty.json", "", 9),
    make_file_row("upper.JSON", report_text("upper"), 9),
]

_PRIORITIES = [
    2.9,
    "007",
    "-1",
    -1.5,
    True,
    None,
    2**31,
    2**31 - 0.5,
    1e30,
    "1.0",
    [1],
    " 3",
    1e2,
    "٣",
]
_REPLY_TEXTS = [
    (
        "full",
        '{"risk_level": "low", "immediate_actions": [{"case_ref": 7001, "owner": "First"}]}',
    ),
    ("full", "No decision today."),
    (
        "nan",
        '\n```JSON\n{"immediate_actions":[{"case_ref":"7001","priority":5},{"case_ref":7001,"owner":3}]}```',
    ),
    (
        "odd",
        'Here: {"risk_level": " LOW", "risk_level": "Medium", "immediate_actions": [{"case_ref": null}]} Done.',
    ),
    (
        "other",
        json.dumps(
            {
                "immediate_actions": [
                    {"priority": priority} for priority in _PRIORITIES
                ]
                + ["x", {}]
            }
        ),
    ),
    (
        "other",
        json.dumps(
            {
                "immediate_actions": [
                    {"case_ref": 10**45, "action": 1.0, "owner": False, "reason": []}
                ]
            }
        ),
    ),
    (
        "other",
        json.dumps(
            {
                "department_directives": [
                    3,
                    {"department": 4, "timeline": "today"},
                    {},
                ],
                "risk_level": 1,
            }
        ),
    ),
    (
        "other",
        json.dumps(
            {
                "payer_directives": [{"payer": "P", "timeline": "today"}] * 2,
                "immediate_actions": "none",
            }
        ),
    ),
    (
        "other",
        json.dumps(
            {
                "pipeline_feedback": {
                    "model_health": "",
                    "observations": ["", 1, "a", None, "a"],
                }
            }
        ),
    ),
    (
        "other",
        '{"pipeline_feedback": [], "situation_assessment": "Needs MANUAL Review", "executive_summary": ""}',
    ),
    ("other", '[{"risk_level": "critical"}]'),
    ("other", '```python\nprint({})\n``` and ```{"risk_level": "LOW"}```'),
    ("other", '{"note": "a fence ```{}``` inside"}'),
    ("other", '```{"risk_level": "LOW"}'),
    ("other", " \t{}\r\n"),
    ("other", "\u00a0{}"),
    ("other", "{} {}"),
    ("other", "{'risk_level': 'LOW'}"),
    ("other", '{"risk_level": "LOW",}'),
    ("other", '{"score": NaN}'),
    ("other", '{"text": "line\nbreak"}'),
    ("other", '{"risk_level": "LO'),
    ("other", ""),
    ("other", None),
]
DECISION_REPLIES = [
    {
        "reply_id": reply_id,
        "run_id": run_id,
        "replied_at": datetime(2026, 2, 2),
        "model_name": "test",
        "reply_text": text,
    }
    for reply_id, (run_id, text) in enumerate(_REPLY_TEXTS)
] * 2

_TRAINING_RUNS = [
    (
        datetime(2026, 2, 1, 2),
        '{"total_records": 9, "tier_distribution": {"tier_0_normal": {"pct": 50}}}',
    ),
    (
        datetime(2026, 2, 1, 2),
        '{"total_records": 9.0, "tier_distribution": {"tier_0_normal": {"pct": 92.5}}}',
    ),
    (datetime(2026, 2, 1, 4), "not JSON"),
    (datetime(2026, 5, 1), '{"thresholds": {"threshold_A": 1, "threshold_B": "0"}}'),
    (
        datetime(2026, 2, 1, 1),
        '{"tier_distribution": {"tier_0_normal": {"count": 40, "pct": 100}}}',
    ),
]
MODEL_REGISTRY = [
    {
        "entry_id": 10 * i,
        "model_version": f"v{trained_at:%Y%m%d_%H%M%S}",
        "trained_at": trained_at,
        "metrics": metrics,
        "notes": "",
        "artifact_dir": "models",
    }
    for i, (trained_at, metrics) in enumerate(_TRAINING_RUNS, 1)
]

TABLES = {
    "billing_files": BILLING_FILES,
    "report_files": REPORT_FILES,
    "decision_replies": DECISION_REPLIES,
    "model_registry": MODEL_REGISTRY,
}
