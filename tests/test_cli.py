"""The command line runs the whole flow: load, refresh, dashboard, export, checks and a job."""

from __future__ import annotations

import glob
import json
import os

from salesmart.cli import main
from tests.conftest import sample


def _lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out += [line for line in fh.read().splitlines() if line]
    return out


def test_command_line_flow(spark, tmp_path, capsys):
    source, warehouse = str(tmp_path / "source"), str(tmp_path / "warehouse")
    assert main(["load", "--extracts", sample("sf0.001"), "--source", source]) == 0
    assert main(["refresh", "--source", source, "--warehouse", warehouse]) == 2  # customers without an office
    assert main(["refresh", "--source", source, "--warehouse", warehouse, "--missing-office", "keep"]) == 0
    out = capsys.readouterr().out
    assert '"table_name": "fact_office_sales"' in out
    assert main(["dashboard", "--warehouse", warehouse, "--out", str(tmp_path / "doc"), "--view", "quarterly"]) == 0
    doc = json.loads(_lines(str(tmp_path / "doc"))[0])
    assert list(doc) == ["stock_health", "city_sales", "productline_sales", "product_sales", "office_sales", "meta"]
    assert all(" Q" in row["period"] for row in doc["city_sales"])
    assert main(["export", "--warehouse", warehouse, "--out", str(tmp_path / "reports"), "--country", "all"]) == 0
    assert len(_lines(str(tmp_path / "reports" / "product_sales"))) <= 8
    period = ["--view", "quarterly", "--period", "Q2", "--year", "2025"]
    assert main(["export", "--warehouse", warehouse, "--out", str(tmp_path / "spring"), *period]) == 0
    assert {json.loads(row)["period"] for row in _lines(str(tmp_path / "spring" / "city_sales"))} == {"2025 Q2"}
    assert main(["checks", "--source", source, "--out", str(tmp_path / "checks")]) == 0
    assert len(_lines(str(tmp_path / "checks" / "data_rules_audit"))) == 4
    assert main(["job", "customer_countries", "--source", source, "--out", str(tmp_path / "countries")]) == 0
    assert _lines(str(tmp_path / "countries"))
