"""Compare the CSV, report and reply jobs against a row-by-row Python reference implementation."""

import pytest

from claimsift.plans import decisions, ingestion, reports
from claimsift.streaming import jobs as streams
from tests import odd_documents, plain_python
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    get_sample_data_dir,
    read_table_rows,
    write_tables,
)

JOBS = [
    ingestion.check_file_structure,
    ingestion.read_billing_files,
    ingestion.ingest_billing_files,
    streams.stream_ingest_files,
    reports.run_history,
    reports.latest_report,
    reports.report_decision_status,
    reports.saved_report_cases,
    reports.report_model_health,
    decisions.extract_reply_json,
    decisions.normalize_decisions,
    decisions.decision_actions,
    decisions.decision_directives,
    decisions.decision_feedback_notes,
    decisions.critical_case_coverage,
    decisions.build_decision_reports,
]


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def documents(request, tmp_path_factory):
    if request.param == "odd":
        return (
            write_tables(tmp_path_factory.mktemp("documents"), **odd_documents.TABLES),
            odd_documents.TABLES,
        )
    data_dir = get_sample_data_dir(request.param)
    return data_dir, {
        name: read_table_rows(data_dir, name) for name in odd_documents.TABLES
    }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_python_reference(spark, documents, job):
    data_dir, tables = documents
    expected = list(getattr(plain_python, job.__name__)(tables))
    assert expected
    assert_same_rows(collect_rows(job(spark, data_dir)), expected)


def test_case_briefs_format_every_case(spark, documents):
    data_dir, tables = documents
    briefs = collect_by_key(decisions.case_briefs(spark, data_dir), "run_id", "case_no")
    cases = list(plain_python.saved_report_cases(tables))
    assert len(briefs) == len(cases)
    for case in cases:
        brief = briefs[case["run_id"], case["case_no"]]
        charge, payment = (
            case["charge_amount_usd"] or 0,
            case["payment_amount_usd"] or 0,
        )
        tolerance_factors = (1 - 1e-12, 1 + 1e-12)
        assert brief["charge_text"] in {
            f"${charge * factor:,.2f}" for factor in tolerance_factors
        }
        assert brief["payment_text"] in {
            f"${payment * factor:,.2f}" for factor in tolerance_factors
        }
        expected_ratios = {
            f"{payment / charge * factor:.1%}" if charge > 0 else "N/A"
            for factor in tolerance_factors
        }
        assert brief["ratio_text"] in expected_ratios
        assert brief["rules_text"] == (", ".join(case["rules_triggered"]) or "none")
        record_label = "?" if case["record_index"] is None else case["record_index"]
        assert brief["case_text"].startswith(
            f"CASE {case['case_no']} | record #{record_label}\n"
        )


def test_situation_briefs_contain_expected_sections_and_all_cases(spark, documents):
    data_dir, tables = documents
    briefs = collect_by_key(decisions.situation_briefs(spark, data_dir), "run_id")
    case_briefs = collect_by_key(
        decisions.case_briefs(spark, data_dir), "run_id", "case_no"
    )
    current_reports = plain_python.get_current_reports(tables)
    metrics = plain_python.parse_json_object(
        max(tables["model_registry"], key=lambda entry: entry["entry_id"])["metrics"]
    )
    assert briefs.keys() == current_reports.keys()
    for run_id, (_, report) in current_reports.items():
        row, get_field = briefs[run_id], plain_python.at
        section_conditions = {
            "header": True,
            "overview": get_field(report, "anomaly_summary", dict),
            "evidence": get_field(report, "track_breakdown", dict)
            or get_field(report, "rule_breakdown", dict),
            "tier3_cases": True,
            "tier2_patterns": (get_field(report, "tier_2_summary.count", int) or 0) > 0,
            "model_health": get_field(metrics, "tier_distribution", dict),
        }
        cases = plain_python.enumerate_objects(report, "tier_3_cases")
        case_texts = [case_briefs[run_id, case_no]["case_text"] for case_no, _ in cases]
        assert row["sections"] == [
            name for name, included in section_conditions.items() if included
        ]
        assert row["brief"].count("\n\n") >= len(row["sections"]) - 1
        assert (
            run_id in row["brief"]
            and ("\n".join(case_texts) or "There are none") in row["brief"]
        )
        assert row["n_cases"] == len(case_texts)
        assert (row["n_chars"], row["n_words"]) == (
            len(row["brief"]),
            len(row["brief"].split()),
        )
