from pathlib import Path

import pytest

from tellerhouse import cli
from tellerhouse.sources.ledger import read_current_ledger


def test_every_query_is_listed_and_documented(capsys):
    cli.main(["list"])
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(cli.available_queries())
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert [name for name in query_names if f"- `{name}`:" not in query_docs] == []


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_writes_reports_for_catalog_table(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    read_current_ledger(spark, f"{data_root}/sf0.001").createOrReplaceTempView("txns")
    cli.main(["table-reports", "txns", str(tmp_path), "--cities", "3"])
    (top_cities_path,) = tmp_path.glob("top_cities_csv/*.csv")
    assert len(top_cities_path.read_text(encoding="utf-8").splitlines()) == 4
    assert not spark.read.parquet(str(tmp_path / "daily_channel_spend")).isEmpty()
