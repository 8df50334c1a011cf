"""The command line runs loads and jobs on a folder of sources."""

from __future__ import annotations

import pytest

from tidymart.__main__ import main


def test_load_selected_tables_and_run_a_job(spark, sf0001, capsys):
    assert main(["load", sf0001, "dim_store_details", "dim_products"]) == 0
    out = capsys.readouterr().out
    assert "dim_store_details" in out and "dim_users" not in out
    assert main(["run", sf0001, "top_store_country"]) == 0
    assert "country_code" in capsys.readouterr().out


def test_unknown_table_is_refused(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["load", sf0001, "no_such_table"])
