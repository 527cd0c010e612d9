"""Tests that every job with a SQL statement matches the result of running that statement in DuckDB."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from claimsift.catalog import JOBS
from claimsift.statements import load_statements
from tests import odd_documents, odd_rows
from tests.support import (
    MODEL_TABLES,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    get_sample_data_dir,
    write_tables,
)

STATEMENTS = load_statements()
REQUIRED_OPTIONS = {"register_model_version": {"trained_at": datetime(2026, 4, 1, 6)}}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, tmp_path_factory, small_data):
    if request.param != "odd":
        return get_sample_data_dir(request.param)
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for name in MODEL_TABLES:
        shutil.copy(Path(small_data) / f"{name}.parquet", edge_case_dir)
    return write_tables(
        edge_case_dir,
        **odd_rows.generate_tables(),
        model_registry=odd_documents.MODEL_REGISTRY,
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = (
        connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table().to_pylist()
    )
    assert_same_rows(
        collect_rows(JOBS[name](spark, data_dir, **REQUIRED_OPTIONS.get(name, {}))),
        expected,
    )
