"""Row-by-row reference implementations of the file, report and reply jobs, using the standard library to verify Spark."""

import csv
import io
import json
import math
import re
from collections import Counter
from datetime import date
from decimal import Decimal

from claimsift.schema import ALLOWED_VALUES, BILLING_COLUMNS, CSV_COLUMN_NAMES

HEADER = list(CSV_COLUMN_NAMES.values())
NULL_MARKERS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}


def to_number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def to_id(text):
    if to_number(text) is None:
        return None
    number = Decimal(text)
    return int(number) if -(2**63) <= number < 2**63 and number == int(number) else None


def to_date(text):
    match = re.fullmatch(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", text or "")
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def failed_checks(row):
    numeric_cols = (
        "patient_id",
        "physician_id",
        "age",
        "charge_amount_usd",
        "payment_amount_usd",
    )
    failed = [
        f"numeric_{name}"
        for name in numeric_cols
        if row[name] is not None and to_number(row[name]) is None
    ]
    failed += [
        f"category_{name}"
        for name, allowed in ALLOWED_VALUES.items()
        if row[name] not in (None, *allowed)
    ]
    age, charge, payment = (
        math.nan if to_number(row[name]) is None else float(row[name])
        for name in numeric_cols[2:]
    )
    admission_date = to_date(row["admission_date"])
    discharge_date = to_date(row["discharge_date"])
    appointment_id = row["appointment_id"]
    violations = {
        "age_range": age < 0 or age > 120,
        "charge_positive": charge <= 0,
        "payment_non_negative": payment < 0,
        "payment_within_charge": payment > charge,
        "appointment_format": appointment_id is not None
        and not re.fullmatch("A[0-9]{5}", appointment_id),
        "admission_present": row["visit_type"] == "Inpatient"
        and not row["admission_date"],
        "discharge_present": row["visit_type"] == "Inpatient"
        and not row["discharge_date"],
        "date_order": admission_date
        and discharge_date
        and discharge_date < admission_date,
    }
    return sorted(
        failed + [name for name, is_violated in violations.items() if is_violated]
    )


def parse_csv_records(text):
    """Parse CSV text into records, or return None if an unclosed quote consumes the appended sentinel line."""
    records = [
        record
        for record in csv.reader(
            io.StringIO(text.removeprefix("\ufeff") + "\nlast line", "")
        )
        if record
    ]
    return records[:-1] if records[-1] == ["last line"] else None


def get_file_status(file):
    if not file["file_name"].lower().endswith(".csv"):
        return "unsupported"
    records = parse_csv_records(file["file_text"])
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "unreadable"
    if len(records) < 2:
        return "empty"
    return "missing_columns" if set(HEADER) - set(records[0]) else "ok"


def check_file_structure(tables):
    files = tables["billing_files"]
    default_name = min(
        (file["file_name"] for file in files if get_file_status(file) != "unsupported"),
        default=None,
    )
    for file in files:
        details = dict.fromkeys(["n_rows", "missing_columns", "extra_columns"])
        if get_file_status(file) in ("ok", "missing_columns"):
            header, *rows = parse_csv_records(file["file_text"])
            details = dict(
                zip(
                    details,
                    [
                        len(rows),
                        sorted({*HEADER} - {*header}),
                        sorted({*header} - {*HEADER}),
                    ],
                )
            )
        name = file["file_name"]
        yield {
            "file_name": name,
            "status": get_file_status(file),
            **details,
            "is_default": name == default_name,
        }


def file_rows(file):
    if get_file_status(file) != "ok":
        return []
    header, *records = parse_csv_records(file["file_text"])
    rows = []
    for row_no, record in enumerate(records, 1):
        fields = [(record + [""] * len(header))[header.index(name)] for name in HEADER]
        values = [None if field in NULL_MARKERS else field for field in fields]
        rows.append(
            {
                "file_name": file["file_name"],
                "row_no": row_no,
                **dict(zip(BILLING_COLUMNS, values)),
            }
        )
    return rows


def read_billing_files(tables):
    return [row for file in tables["billing_files"] for row in file_rows(file)]


def ingest_billing_files(tables):
    for rows in map(file_rows, tables["billing_files"]):
        if any(map(failed_checks, rows)):
            continue
        fill_values = {"insurance_id": "missing"}
        for name in ("diagnosis", "visit_reason", "payer_name"):
            counts = Counter(row[name] for row in rows if row[name] is not None)
            fill_values[name] = max(sorted(counts), key=counts.get, default=None)
        for row in rows:
            yield {
                **row,
                **{
                    name: fill_value
                    for name, fill_value in fill_values.items()
                    if row[name] is None
                },
                **{name: to_id(row[name]) for name in ("patient_id", "physician_id")},
                **{
                    name: to_number(row[name])
                    for name in ("age", "charge_amount_usd", "payment_amount_usd")
                },
                **{
                    name: to_date(row[name])
                    for name in ("visit_date", "admission_date", "discharge_date")
                },
            }


def stream_ingest_files(tables):
    for file in tables["billing_files"]:
        row_failures = [failed_checks(row) for row in file_rows(file)]
        outcome = "invalid" if any(row_failures) else "accepted"
        yield {
            "file_name": file["file_name"],
            "outcome": outcome if row_failures else get_file_status(file),
            "rows_loaded": 0 if any(row_failures) else len(row_failures),
            "invalid_rows": sum(map(bool, row_failures)),
            "failed_checks": sorted(set().union(*row_failures)),
        }


def at(value, path, kind):
    """Return the value at a dotted path if it has the expected type, otherwise None."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if kind is float and type(value) is int:
        return float(value)
    return value if type(value) is kind else None


def parse_json_object(text, constants=None):
    try:
        value = json.loads(text, parse_constant=(constants or {}).__getitem__)
    except (ValueError, KeyError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def reports(tables):
    """Yield (file, report) pairs, oldest first."""
    for file in sorted(
        tables["report_files"],
        key=lambda file: (file["modified_at"], file["file_name"]),
    ):
        report = parse_json_object(file["file_text"], {"NaN": None})
        if (
            file["file_name"].endswith(".json")
            and at(report, "run_id", str) is not None
        ):
            yield file, report


def get_current_reports(tables):
    return {report["run_id"]: (file, report) for file, report in reports(tables)}


def run_history(tables):
    list_no = 0
    for file, report in sorted(
        reports(tables), key=lambda pair: pair[0]["file_name"], reverse=True
    ):
        run_summary = {
            "run_id": report["run_id"],
            "run_date": at(report, "run_date", str),
            "source_name": at(report, "batch_info.source", str),
            "total_records": at(report, "batch_info.total_records", int),
            "tier_3": at(report, "anomaly_summary.tier_3_investigate_immediately", int),
            "tier_2": at(report, "anomaly_summary.tier_2_scheduled_review", int),
            "tier_1": at(report, "anomaly_summary.tier_1_monitor", int),
            "tier_0": at(report, "anomaly_summary.tier_0_normal", int),
            "anomaly_rate_pct": at(
                report, "anomaly_summary.overall_anomaly_rate_pct", float
            ),
        }
        if None not in run_summary.values():
            list_no += 1
            yield {"file_name": file["file_name"], "list_no": list_no, **run_summary}


def latest_report(tables):
    for file, report in [
        pair for pair in reports(tables) if "_summary" not in pair[0]["file_name"]
    ][-1:]:
        yield {
            "file_name": file["file_name"],
            "modified_at": file["modified_at"],
            "run_id": report["run_id"],
            "source_name": at(report, "batch_info.source", str),
            "total_records": at(report, "batch_info.total_records", int),
            "tier_3": at(report, "anomaly_summary.tier_3_investigate_immediately", int),
        }


def report_decision_status(tables):
    report_times_by_run = {}
    for file, report in reports(tables):
        report_times_by_run.setdefault(report["run_id"], []).append(file["modified_at"])
    for run_id, report_times in report_times_by_run.items():
        reply_times = {
            row["reply_id"]: row["replied_at"]
            for row in tables["decision_replies"]
            if row["run_id"] == run_id
        }
        yield {
            "run_id": run_id,
            "n_reports": len(report_times),
            "reported_at": min(report_times),
            "n_replies": len(reply_times),
            "decided": bool(reply_times),
            "last_replied_at": max(reply_times.values(), default=None),
        }


def enumerate_objects(value, path):
    return [
        (item_no, item)
        for item_no, item in enumerate(at(value, path, list) or [], 1)
        if isinstance(item, dict)
    ]


def saved_report_cases(tables):
    for run_id, (_, report) in get_current_reports(tables).items():
        for case_no, case in enumerate_objects(report, "tier_3_cases"):
            float_fields = (
                "score_A",
                "score_B",
                "charge_z_score",
                "charge_amount_USD",
                "payment_amount_USD",
            )
            yield {
                "run_id": run_id,
                "case_no": case_no,
                **{
                    name: at(case, name, int)
                    for name in ("record_index", "patient_id", "physician_id")
                },
                "cluster_id": at(case, "cluster", int),
                **{
                    name: at(case, name, str)
                    for name in (
                        "department",
                        "diagnosis",
                        "claim_status",
                        "payer_name",
                    )
                },
                **{name.lower(): at(case, name, float) for name in float_fields},
                "rules_triggered": [
                    rule
                    for rule in at(case, "rules_triggered", list) or []
                    if isinstance(rule, str)
                ],
            }


def report_model_health(tables):
    entries = sorted(
        tables["model_registry"],
        key=lambda entry: (entry["trained_at"], entry["entry_id"]),
    )
    for run_id, (file, report) in get_current_reports(tables).items():
        entry = next(
            (
                entry
                for entry in reversed(entries)
                if entry["trained_at"] <= file["modified_at"]
            ),
            {},
        )
        normal_pct = at(
            parse_json_object(entry.get("metrics", "")),
            "tier_distribution.tier_0_normal.pct",
            float,
        )
        run_rate = at(report, "anomaly_summary.overall_anomaly_rate_pct", float)
        training_rate = None if normal_pct is None else 100 - normal_pct
        yield {
            "run_id": run_id,
            "entry_id": entry.get("entry_id"),
            "model_version": entry.get("model_version"),
            "run_rate_pct": run_rate,
            "training_rate_pct": training_rate,
            "rate_ratio": (
                run_rate / training_rate
                if run_rate is not None and training_rate
                else None
            ),
        }


def find_json(text):
    text = text or ""
    segments = text.split("```")
    candidates = {
        "direct": text,
        "fenced": re.sub("(?i)^json", "", segments[1]) if len(segments) > 2 else "",
        "braces": text[text.find("{") : text.rfind("}") + 1],
    }
    for method, candidate in candidates.items():
        if parse_json_object(candidate) is not None:
            return method, candidate.strip(" \t\r\n")
    return "none", None


def replies(tables):
    """Yield (reply_id, run_id, parsed JSON object or None) for each reply, deduplicated by reply_id."""
    for row in {row["reply_id"]: row for row in tables["decision_replies"]}.values():
        yield row["reply_id"], row["run_id"], parse_json_object(
            find_json(row["reply_text"])[1] or ""
        )


def get_latest_replies(tables):
    sorted_replies = sorted(
        tables["decision_replies"], key=lambda row: (row["replied_at"], row["reply_id"])
    )
    return {row["run_id"]: row for row in sorted_replies}


def as_text(value):
    return str(value) if type(value) in (str, int) else None


def extract_reply_json(tables):
    for row in {row["reply_id"]: row for row in tables["decision_replies"]}.values():
        method, json_text = find_json(row["reply_text"])
        yield {
            "reply_id": row["reply_id"],
            "run_id": row["run_id"],
            "method": method,
            "json_text": json_text,
        }


def model_health(reply):
    reported_health = at(reply, "pipeline_feedback.model_health", str)
    return (
        "NEEDS_REVIEW"
        if reply is None
        else "HEALTHY" if reported_health is None else reported_health
    )


def normalize_decisions(tables):
    for reply_id, run_id, reply in replies(tables):
        risk = (at(reply, "risk_level", str) or "").upper()
        assessment, summary = (
            at(reply, name, str)
            or f"{name.replace('_', ' ').capitalize()} unavailable — manual review required."
            for name in ("situation_assessment", "executive_summary")
        )
        yield {
            "reply_id": reply_id,
            "run_id": run_id,
            "is_fallback": reply is None,
            "risk_level": risk if risk in ("CRITICAL", "MEDIUM", "LOW") else "HIGH",
            "n_actions": (
                1
                if reply is None
                else len(enumerate_objects(reply, "immediate_actions"))
            ),
            "n_department_directives": len(
                at(reply, "department_directives", list) or []
            ),
            "n_payer_directives": len(at(reply, "payer_directives", list) or []),
            "model_health": model_health(reply),
            "situation_assessment": assessment,
            "executive_summary": summary,
            "needs_manual_review": "unavailable" in assessment.lower()
            or "manual review" in assessment.lower(),
        }


def parse_priority(value):
    is_numeric = type(value) in (int, float) or (
        isinstance(value, str) and re.fullmatch("[0-9]+", value)
    )
    return int(value) if is_numeric and -(2**31) - 1 < float(value) < 2**31 else 99


def decision_actions(tables):
    fallback = {
        "case_ref": "all_tier3",
        "action": "Manually review all Tier 3 cases — LLM engine offline.",
    }
    for reply_id, run_id, reply in replies(tables):
        actions = (
            [(1, fallback)]
            if reply is None
            else enumerate_objects(reply, "immediate_actions")
        )
        ranked = sorted(
            (parse_priority(action.get("priority", item_no)), item_no, action)
            for item_no, action in actions
        )
        for rank, (priority, item_no, action) in enumerate(ranked, 1):
            yield {
                "reply_id": reply_id,
                "item_no": item_no,
                "run_id": run_id,
                "place": rank,
                "priority": priority,
                "case_ref": as_text(action.get("case_ref", "N/A")),
                "action_text": as_text(
                    action.get("action", "Review this record manually.")
                ),
                "owner": as_text(action.get("owner", "Compliance Manager")),
                "reason": as_text(action.get("reason", "")),
            }


def decision_directives(tables):
    for reply_id, run_id, reply in replies(tables):
        for kind in ("department", "payer"):
            for item_no, item in enumerate_objects(reply, f"{kind}_directives"):
                yield {
                    "reply_id": reply_id,
                    "kind": kind,
                    "item_no": item_no,
                    "run_id": run_id,
                    "addressee": as_text(item.get(kind)),
                    "finding": as_text(item.get("finding")),
                    "directive": as_text(item.get("directive")),
                    "timeline": (
                        as_text(item.get("timeline")) if kind == "department" else None
                    ),
                }


def decision_feedback_notes(tables):
    for reply_id, run_id, reply in replies(tables):
        for kind in ("observations", "threshold_recommendations", "data_quality_flags"):
            for item_no, note in enumerate(
                at(reply, f"pipeline_feedback.{kind}", list) or [], 1
            ):
                if isinstance(note, str):
                    key_fields = {
                        "reply_id": reply_id,
                        "kind": kind,
                        "item_no": item_no,
                        "run_id": run_id,
                    }
                    yield {
                        **key_fields,
                        "model_health": model_health(reply),
                        "note": note,
                    }


def critical_case_coverage(tables):
    latest_replies = get_latest_replies(tables)
    owners = {}
    for action in decision_actions(tables):
        owners.setdefault((action["reply_id"], action["case_ref"]), []).append(
            action["owner"]
        )
    for case in saved_report_cases(tables):
        reply_id = latest_replies.get(case["run_id"], {}).get("reply_id")
        case_owners = (
            []
            if case["patient_id"] is None
            else owners.get((reply_id, str(case["patient_id"])), [])
        )
        yield {
            **{name: case[name] for name in ("run_id", "case_no", "patient_id")},
            "reply_id": reply_id,
            "n_actions": len(case_owners),
            "covered": bool(case_owners),
            "owner": case_owners[0] if case_owners else None,
        }


def build_decision_reports(tables):
    latest_replies = get_latest_replies(tables)
    decisions = {row["reply_id"]: row for row in normalize_decisions(tables)}
    fallback_counts = {
        "n_actions": 1,
        "n_department_directives": 0,
        "n_payer_directives": 0,
    }
    fallback = {"is_fallback": True, "risk_level": "HIGH", **fallback_counts}
    for run_id, (file, report) in get_current_reports(tables).items():
        reply = latest_replies.get(run_id, {})
        yield {
            "run_id": run_id,
            "source_report": file["file_name"],
            "run_date": at(report, "run_date", str),
            "tier3_count": len(at(report, "tier_3_cases", list) or []),
            "tier2_count": at(report, "tier_2_summary.count", int) or 0,
            "reply_id": reply.get("reply_id"),
            "model_name": reply.get("model_name"),
            **{
                name: decisions.get(reply.get("reply_id"), fallback)[name]
                for name in fallback
            },
        }
