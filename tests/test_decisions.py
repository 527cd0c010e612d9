"""Tests for briefs, model requests and decision reports, using fake models and synthetic replies."""

import io
import json
import re
from dataclasses import dataclass, field
from datetime import datetime

import pytest

from claimsift.functions.frames import create_small_dataframe, with_columns
from claimsift.operators import briefs, chat
from claimsift.plans import decisions
from claimsift.sources.outputs import Outputs
from tests.odd_documents import FULL_CASE, REPORT_FILES, TABLES, report_text
from tests.support import (
    collect_by_key,
    make_file_row,
    collect_rows,
    read_saved_documents,
    write_folder,
    write_tables,
)


@pytest.fixture
def documents(tmp_path) -> str:
    return write_tables(tmp_path / "documents", **TABLES)


def make_flaky_model() -> chat.ChatModel:
    """Return a fake model that times out N times, where N is the prompt's leading digit.

    Prompts starting with "cut off" get truncated JSON instead. The class is defined
    locally so that it is pickled by value when sent to the executors.
    """

    @dataclass
    class FlakyModel:
        name: str = "flaky"
        asked: list = field(default_factory=list)

        def answer(self, system_prompt: str, user_prompt: str) -> str:
            self.asked.append(user_prompt)
            if user_prompt.startswith("cut off"):
                return '{"immediate_actions": [{"case_ref": 1}, {"case_'
            if self.asked.count(user_prompt) <= int(user_prompt[0]):
                raise TimeoutError("no answer")
            return '{"risk_level": "LOW"}'

    return FlakyModel()


def test_case_text_lists_fields_in_order_and_marks_missing_values(spark, documents):
    cases = collect_by_key(decisions.case_briefs(spark, documents), "run_id", "case_no")
    assert cases["full", 1]["case_text"].splitlines() == [
        "CASE 1 | record #4",
        "  patient: 7001; age: 61; department: Oncology",
        '  diagnosis: NaN, "NaN" \\; visit type: Inpatient; emergency: Yes',
        "  claim status: Paid; payer: Example Mutual; payer type: Insurance",
        "  charge: $1,234.50; payment: $506.14; payment ratio: 41.0%",
        "  score A: 0.0004; score B: -0.25; charge z-score: 3.0",
        "  rules: charge_zscore_gt3, paid_claim_low_payment_ratio; cluster: 2",
    ]
    assert (
        "patient: N/A" in cases["odd", 2]["case_text"]
        and "score A: ?; score B: ?" in cases["odd", 2]["case_text"]
    )


def test_saves_one_prompt_per_run(spark, documents, output_dir, saved):
    for _ in range(2):
        briefs_by_run = collect_by_key(
            decisions.situation_briefs(spark, documents, output_dir=output_dir),
            "run_id",
        )
    prompts = saved("prompts")
    assert len(prompts) == len(briefs_by_run)
    for prompt in prompts:
        assert prompt["system_prompt"] == briefs.SYSTEM_PROMPT
        assert (
            prompt["user_prompt"]
            == f"{briefs_by_run[prompt['run_id']]['brief']}\n\n{briefs.DECISION_REQUEST}"
        )


def test_makes_up_to_three_attempts_and_resubmits_failed_or_modified_runs(
    spark, output_dir
):
    rows = [
        (f"run_{opening}", opening, None, datetime(2020, 1, 1))
        for opening in ("0", "2", "3", "cut off")
    ]
    runs_df = create_small_dataframe(
        spark,
        rows,
        "run_id string, opening string, closing string, modified_at timestamp_ntz",
    )
    empty_cases_df = create_small_dataframe(
        spark, [], "run_id string, case_no int, case_text string"
    )

    def request_decisions(runs_df, model) -> dict:
        outputs = Outputs(spark, output_dir)
        settings = chat.ChatSettings(pause_seconds=0)
        return collect_by_key(
            decisions.request_and_log(
                briefs.Briefs(runs_df, empty_cases_df), model, outputs, settings
            ),
            "run_id",
        )

    *replies, truncated = (
        row for _, row in sorted(request_decisions(runs_df, make_flaky_model()).items())
    )
    assert [(row["attempts"], row["reply_text"], row["error"]) for row in replies] == [
        (1, '{"risk_level": "LOW"}', None),
        (3, '{"risk_level": "LOW"}', None),
        (3, "", "TimeoutError('no answer')"),
    ]
    assert (truncated["attempts"], truncated["reply_text"]) == (
        3,
        "",
    ) and "JSONDecodeError" in truncated["error"]
    assert sorted(request_decisions(runs_df, None)) == ["run_3", "run_cut off"]
    risk_levels = sorted(
        row["risk_level"]
        for row in collect_rows(decisions.normalize_decisions(spark, output_dir))
    )
    assert risk_levels == ["HIGH"] * 4 + ["LOW"] * 2
    assert (
        len(
            request_decisions(
                with_columns(runs_df, modified_at="localtimestamp() + INTERVAL 1 DAY"),
                None,
            )
        )
        == 4
    )


def test_model_receives_all_cases_when_brief_exceeds_context_window(
    spark, tmp_path, output_dir, monkeypatch
):
    @dataclass
    class SmallContextModel:
        url: str
        name: str
        context_tokens: int
        reply_tokens: int

        def answer(self, system_prompt: str, user_prompt: str) -> str:
            context = (system_prompt + user_prompt)[
                : 2 * (self.context_tokens - self.reply_tokens)
            ]
            patient_ids = (
                re.findall(r"patient: (\d+)", context)
                if "OVERVIEW" in context and "TIER 2" in context
                else []
            )
            risk_level = "CRITICAL" if "300" in patient_ids else "LOW"
            actions = [
                {"priority": 1, "case_ref": patient_id} for patient_id in patient_ids
            ]
            return json.dumps(
                {
                    "risk_level": risk_level,
                    "immediate_actions": actions,
                    "payer_directives": [{"payer": "P"}],
                }
            )

    cases = [{**FULL_CASE, "patient_id": patient_id} for patient_id in range(369)]
    files = [
        make_file_row("large.json", report_text("large", tier_3_cases=cases)),
        make_file_row(
            "wordy.json",
            report_text("wordy", tier_3_cases=[{**FULL_CASE, "diagnosis": "x" * 9000}]),
        ),
    ]
    monkeypatch.setattr(chat, "HttpChatModel", SmallContextModel)
    options = {
        "output_dir": output_dir,
        "chat_url": "in-process",
        "settings": chat.ChatSettings(context_tokens=4500),
    }
    replies = collect_by_key(
        decisions.request_model_decisions(
            spark, write_tables(tmp_path, report_files=files), **options
        ),
        "run_id",
    )
    decision = json.loads(replies["large"]["reply_text"])
    assert [action["case_ref"] for action in decision["immediate_actions"]] == list(
        map(str, range(369))
    )
    assert (decision["risk_level"], decision["payer_directives"]) == (
        "CRITICAL",
        [{"payer": "P"}],
    )
    assert (
        replies["wordy"]["reply_text"] == ""
        and "raise context_tokens" in replies["wordy"]["error"]
    )


def test_logs_empty_reply_for_every_run_without_model(spark, documents):
    replies = collect_by_key(
        decisions.request_model_decisions(spark, documents), "run_id"
    )
    assert replies.keys() == {"full", "nan", "copied", "wrong", "odd", "bare", "late"}
    assert {(row["reply_text"], row["attempts"]) for row in replies.values()} == {
        ("", 0)
    }


def test_invalid_url_returns_empty_replies_after_three_attempts(spark, documents):
    replies = collect_rows(
        decisions.request_model_decisions(spark, documents, chat_url="nowhere://models")
    )
    assert {
        (row["reply_text"], row["attempts"], "URLError" in row["error"])
        for row in replies
    } == {("", 3, True)}


def test_http_model_posts_system_and_user_prompts(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(b'{"message": {"content": "{}"}}')

    monkeypatch.setattr(chat.urllib.request, "urlopen", fake_urlopen)
    assert (
        chat.HttpChatModel("http://models.invalid/", "small").answer("rules", "brief")
        == "{}"
    )
    body = json.loads(requests[0].data)
    assert requests[0].full_url == "http://models.invalid/api/chat"
    assert (body["model"], [message["content"] for message in body["messages"]]) == (
        "small",
        ["rules", "brief"],
    )


def test_http_model_rejects_reply_truncated_by_token_limit(monkeypatch):
    reply = b'{"message": {"content": "{}"}, "done_reason": "length"}'
    monkeypatch.setattr(
        chat.urllib.request, "urlopen", lambda request, timeout: io.BytesIO(reply)
    )
    with pytest.raises(ValueError, match="out of tokens"):
        chat.HttpChatModel("http://models.invalid/", "small").answer("rules", "brief")


def test_parses_reply_with_oversized_integer(spark, tmp_path):
    reply = {
        "reply_id": 1,
        "reply_text": '{"immediate_actions": [{"priority": 2, "case_ref": %s}]}'
        % ("7" * 5000),
    }
    (action,) = collect_rows(
        decisions.decision_actions(
            spark, write_tables(tmp_path, decision_replies=[reply])
        )
    )
    assert (action["priority"], action["case_ref"]) == (2, "7" * 5000)


def test_run_lookup_returns_status_report_and_latest_decision(spark, tmp_path):
    reply = {
        "immediate_actions": [
            {"priority": 2, "action": "Call"},
            {"priority": 1, "case_ref": 7},
        ],
        "payer_directives": [{"payer": "P", "timeline": "never"}],
        "department_directives": [3, {"department": "Oncology", "timeline": "today"}],
    }
    latest_reply = {
        **TABLES["decision_replies"][0],
        "reply_id": 99,
        "run_id": "copied",
        "reply_text": json.dumps(reply),
    }
    data_dir = write_tables(
        tmp_path,
        **{
            **TABLES,
            "decision_replies": [
                *TABLES["decision_replies"],
                latest_reply,
                latest_reply,
            ],
        },
    )
    runs = collect_by_key(decisions.look_up_runs(spark, data_dir), "run_id")
    assert {run_id: run["status"] for run_id, run in runs.items()} == {
        **dict.fromkeys(["full", "nan", "odd", "copied"], "decided"),
        **dict.fromkeys(["wrong", "bare", "late"], "undecided"),
        "other": "not_found",
    }
    assert (
        set(list(runs["other"].values())[2:])
        == set(list(runs["bare"].values())[4:])
        == {None}
    )
    assert (
        runs["full"]["reply_id"],
        runs["full"]["is_fallback"],
        runs["full"]["directives"],
    ) == (1, True, [])
    copied_run = runs["copied"]
    assert (copied_run["source_report"], copied_run["report_text"]) == (
        "copy_b.json",
        report_text("copied", tier_3_cases=[]),
    )
    assert [
        (action["case_ref"], action["action_text"]) for action in copied_run["actions"]
    ] == [
        ("7", "Review this record manually."),
        ("N/A", "Call"),
    ]
    assert [list(directive.values()) for directive in copied_run["directives"]] == [
        ["department", "Oncology", None, None, "today"],
        ["payer", "P", None, None, None],
    ]
    assert collect_rows(decisions.look_up_runs(spark, data_dir, run_id="copied")) == [
        copied_run
    ]
    requested_runs = collect_by_key(
        decisions.look_up_runs(
            spark,
            data_dir,
            create_small_dataframe(spark, [["nan"], ["?"]], "run_id string"),
        ),
        "run_id",
    )
    assert requested_runs == {"nan": runs["nan"], "?": {**runs["other"], "run_id": "?"}}


def test_writes_one_report_and_memo_per_run_and_lists_unreadable_files(
    spark, documents, tmp_path, output_dir, saved
):
    runs = collect_by_key(
        decisions.build_decision_reports(spark, documents, output_dir=output_dir),
        "run_id",
    )
    report_path = f"{write_folder(tmp_path / 'reports', REPORT_FILES)}/nan.json"
    rerun_df = decisions.build_decision_reports(
        spark, documents, output_dir=output_dir, folder=report_path
    )
    assert collect_rows(rerun_df) == [runs["nan"]]
    file_contents = read_saved_documents(spark, output_dir, "decision_files")
    assert len(file_contents) == 3 * len(runs)
    report = json.loads(file_contents["nan_decisions.json"])
    brief = collect_by_key(decisions.situation_briefs(spark, documents), "run_id")[
        "nan"
    ]["brief"]
    assert file_contents[report["situation_brief_file"]] == brief
    assert [
        action["priority"] for action in report["decision_brief"]["immediate_actions"]
    ] == [2, 5]
    assert (
        "case all_tier3" in file_contents["full_decisions.md"]
        and "risk HIGH" in file_contents["full_decisions.md"]
    )
    unreadable = {
        file["file_name"].removesuffix(".json") for file in saved("unreadable_reports")
    }
    assert unreadable == {
        "cut_off",
        "trailing",
        "bottomless",
        "infinite",
        "list",
        "numbered",
        "empty",
    }
