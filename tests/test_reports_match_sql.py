"""Every report with a DuckDB statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

from importlib import resources

import pytest

from clickfold.operators import SQL_PACKAGES, check_sql
from clickfold.plans import reports
from compare import duck, duck_rows, same_rows, spark_rows
from conftest import copy_tables

NAMES = sorted(
    p.name[:-4]
    for package in SQL_PACKAGES
    if resources.files(package).joinpath("sql").is_dir()
    for p in resources.files(package).joinpath("sql").iterdir()
    if p.name.endswith(".sql")
)
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, data_dir, tmp_path, folder, name):
    source = data_dir / folder
    if not (source / "web_events.parquet").exists():
        pytest.skip(f"no tables in {source}")
    root = copy_tables(source, tmp_path / "export")
    df = getattr(reports, name)(spark, str(root))
    cols, expected = duck_rows(duck(str(root)), check_sql(name))
    assert df.columns == cols
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def test_every_statement_names_a_report():
    for name in NAMES:
        assert callable(getattr(reports, name))
