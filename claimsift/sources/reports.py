"""Read saved daily reports using their declared schema. Files that aren't reports are skipped."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimsift.functions.frames import aliased_columns
from claimsift.operators.ordering import latest_per_group
from claimsift.schema import ID_COLUMNS, IDENTITY_COLUMNS
from claimsift.sources.folders import LAST_CHUNK_NO, assemble_files
from claimsift.sources.strict_json import (
    INTEGER,
    NUMBER,
    STRING,
    STRINGS,
    map_of,
    null_if_empty,
    with_json_fields,
)

# The anomaly_summary key that holds each tier's count.
TIER_KEYS = {
    3: "tier_3_investigate_immediately",
    2: "tier_2_scheduled_review",
    1: "tier_1_monitor",
    0: "tier_0_normal",
}

# Schemas for the daily report JSON and its sections.
OVERVIEW_SCHEMA = {
    **dict.fromkeys(TIER_KEYS.values(), INTEGER),
    "overall_anomaly_rate_pct": NUMBER,
    "high_priority_rate_pct": NUMBER,
}
TRACKS_SCHEMA = {
    "track_A_fired": INTEGER,
    "track_B_fired": INTEGER,
    "track_C_fired": INTEGER,
    "all_three_fired": INTEGER,
    "two_tracks_fired": INTEGER,
    "one_track_fired": INTEGER,
}
CASE_SCHEMA = {
    "record_index": INTEGER,
    "priority": STRING,
    "score_A": NUMBER,
    "score_B": NUMBER,
    "charge_z_score": NUMBER,
    "cluster": INTEGER,
    "charge_amount_USD": NUMBER,
    "payment_amount_USD": NUMBER,
    "age": INTEGER,
    "flags": {"track_A": INTEGER, "track_B": INTEGER, "track_C": INTEGER},
    "rules_triggered": STRINGS,
    **{
        column: INTEGER if column in ID_COLUMNS else STRING
        for column in IDENTITY_COLUMNS
    },
}
TIER_1_SCHEMA = {
    "count": INTEGER,
    "avg_score_A": NUMBER,
    "avg_score_B": NUMBER,
    "top_departments": STRINGS,
}
TIER_2_SCHEMA = {
    **TIER_1_SCHEMA,
    "avg_charge_USD": NUMBER,
    "avg_payment_USD": NUMBER,
    "cluster_distribution": map_of(INTEGER),
    "top_rules": STRINGS,
}
REPORT_SCHEMA = {
    "run_id": STRING,
    "run_date": STRING,
    "batch_info": {"total_records": INTEGER, "source": STRING},
    "anomaly_summary": null_if_empty(OVERVIEW_SCHEMA),
    "track_breakdown": null_if_empty(TRACKS_SCHEMA),
    "rule_breakdown": null_if_empty(map_of(INTEGER)),
    "tier_3_cases": [CASE_SCHEMA],
    "tier_2_summary": TIER_2_SCHEMA,
    "tier_1_summary": TIER_1_SCHEMA,
    "llm_context": STRING,
}


def prune_report_schema(*keys: str, case_fields: Iterable[str] = ()) -> dict:
    """Prune the report schema to run_id, the given ``keys`` and ``case_fields`` to speed up parsing."""
    schema = {key: REPORT_SCHEMA[key] for key in ("run_id", *keys)}
    case_schema = {field: CASE_SCHEMA[field] for field in case_fields}
    return {**schema, "tier_3_cases": [case_schema]} if case_schema else schema


def parse_report_files(files: DataFrame, schema: Mapping = REPORT_SCHEMA) -> DataFrame:
    """Parse each .json file into a row with one column per ``schema`` key. run_id is null for non-report files."""
    json_files = files.filter("endswith(file_name, '.json')").select(
        "file_name", "modified_at", "file_text"
    )
    return with_json_fields(json_files, ["file_text"], schema, nan_as_null=True).drop(
        "candidate_no"
    )


def read_reports(files: DataFrame, schema: Mapping = REPORT_SCHEMA) -> DataFrame:
    """Parse the .json files, keeping those that contain a single JSON object with a run_id."""
    return parse_report_files(files, schema).filter("run_id IS NOT NULL")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the most recently saved report for each run."""
    return latest_per_group(reports, ["run_id"], ["modified_at", "file_name"])


@dataclass(frozen=True)
class SavedReports:
    """Reports stored as whole files or as the daily job's chunks: a header, one chunk per case, and a footer.

    ``files`` has one row per file either way. For a chunked report it holds only the header and footer, which form
    valid JSON with no cases, so no column value grows with a run's case count.
    """

    files: DataFrame
    pieces: DataFrame | None = None

    @classmethod
    def in_pieces(cls, chunks: DataFrame) -> "SavedReports":
        report_chunks = chunks.filter("endswith(file_name, '.json')")
        return cls(
            assemble_files(report_chunks.filter(f"piece_no IN (0, {LAST_CHUNK_NO})")),
            report_chunks,
        )

    def cases(self, fields: Iterable[str]) -> DataFrame:
        """Return run_id, case_no and an ``entry`` struct of the given ``fields`` for each case in each run's report."""
        if self.pieces is None:
            return explode_cases(
                deduplicate_reports(
                    read_reports(self.files, prune_report_schema(case_fields=fields))
                )
            )
        schema = {field: CASE_SCHEMA[field] for field in fields}
        case_chunks = self.pieces.filter(f"piece_no NOT IN (0, {LAST_CHUNK_NO})")
        parsed_cases = with_json_fields(
            case_chunks, ["trim(TRAILING ',' FROM file_text)"], schema, nan_as_null=True
        )
        return parsed_cases.select(
            "run_id",
            *aliased_columns(
                case_no="int(piece_no)", entry=f"struct({', '.join(schema)})"
            ),
        )


def explode_cases(reports: DataFrame) -> DataFrame:
    """Explode the tier_3_cases of parsed reports into one row of run_id, case_no and ``entry`` per case object."""
    entries = reports.selectExpr(
        "run_id", "posexplode(tier_3_cases) AS (position, entry)"
    )
    return entries.filter("entry IS NOT NULL").selectExpr(
        "run_id", "position + 1 AS case_no", "entry"
    )
