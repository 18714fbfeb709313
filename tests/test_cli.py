"""The command-line runner lists and runs catalog jobs."""

from recibo import __main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("price_by_market", "clean_items", "receipt_refresh", "product_identity_groups"):
        assert f"{name}:" in out


def test_runs_a_job_to_an_output_folder(spark, small, scratch):
    out = f"{scratch}/recurrence"
    assert cli.main(["recurrence", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small}/shopping.parquet").select("descricao").distinct().count()
