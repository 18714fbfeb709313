"""Counts taken during a load, landed pages checked against their files, and pack sizes."""

from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from recibo import catalog, schemas
from recibo.operators import landing_audit, pack_sizes
from recibo.plans import load
from recibo.plans.load import ServingPaths
from recibo.sources.documents import PAGE_PARTS
from recibo.sources.tables import read_dataset_table

LOAD_AUDIT_SQL = """
WITH counts AS (
  SELECT 'market' AS tabela, count(*) AS n, count(DISTINCT cnpj) AS keys,
    count(*) FILTER (length(cnpj) <> 14 OR length(uf) <> 2) AS wrong, 0 AS lost FROM market
  UNION ALL SELECT 'nfe_information', count(*), count(DISTINCT chave_de_acesso), count(*) FILTER (length(chave_de_acesso) <> 44),
    count(*) FILTER (cnpj NOT IN (SELECT cnpj FROM market WHERE cnpj IS NOT NULL)) FROM nfe_information
  UNION ALL SELECT 'products', count(*), count(DISTINCT uid), 0, 0 FROM products
  UNION ALL SELECT 'shopping', count(*), count(DISTINCT uid), count(*) FILTER (length(chave_de_acesso) <> 44),
    count(*) FILTER (chave_de_acesso NOT IN (SELECT chave_de_acesso FROM nfe_information WHERE chave_de_acesso IS NOT NULL)
      OR product_uid NOT IN (SELECT uid FROM products WHERE uid IS NOT NULL)) FROM shopping
)
SELECT tabela, n, n - keys, wrong, lost FROM counts
"""


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_load_counts_equal_separate_checks(spark, data_dir, dataset):
    con = duckdb.connect()
    for t in ("shopping", "products", "nfe_information", "market"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{dataset}/{t}.parquet')")
    got = sorted(map(tuple, catalog.load_audit(spark, f"{data_dir}/{dataset}").collect()))
    assert got == sorted(con.execute(LOAD_AUDIT_SQL).fetchall())


def test_a_later_load_counts_only_what_it_reads(spark, small, scratch):
    trusted = {name: read_dataset_table(spark, small, name) for name in ("market", "nfe_information")}
    paths = ServingPaths(scratch)
    load.load_all(spark, trusted, paths, audit=True)
    again = load.load_all(spark, trusted, paths, audit=True)
    assert all(counts[c] == 0 for counts in again.values() for c in load.AUDIT_COUNTS)
    later = F.lit(datetime(2030, 1, 1)).cast("timestamp_ntz")
    new = trusted["market"].limit(1).withColumns({"updated_at": later, "uf": F.lit("?")})
    trusted["market"] = trusted["market"].unionByName(new).unionByName(new)
    counts = load.load_all(spark, trusted, paths, audit=True)["market"]
    assert [counts[c] for c in load.AUDIT_COUNTS] == [2, 1, 2, 0]


def test_pages_against_files(spark):
    def at(day):
        return datetime(2024, 1, day)

    # Made-up pages and files: same, changed and lost lines, and a page fetched again.
    two = [["ARROZ", "1", "UN", "5,00", "more"], ["", None], ["FEIJAO", "2", "", "7,00"]]
    pages = [(1, at(1), two, None, "11 11"), (2, at(1), two, None, "2222"), (3, at(1), two, None, "3333"), (4, at(1), two, None, "no digits"),
             (5, at(1), [["OLD"]], None, "4444"), (6, at(2), [], None, "4444"), (7, None, None, None, None), (8, at(1), None, None, "5555")]
    arroz, feijao = ("ARROZ", "1", "UN", "5,00"), ("FEIJAO", "2", None, "7,00")

    def file(name, key, day, *lines):
        label = (name, 0, "Chave de Acesso", key, None, None, None, None, at(day))
        return [label, *[(name, i * 70_000, None, None, *cells, at(day)) for i, cells in enumerate(lines, 1)]]

    rows = file("a", "1111", 1, arroz, feijao) + file("b", "22 22", 1, feijao, arroz) + file("c", "2222", 2, arroz) + file("d", "4444", 1)
    rows += file("a", "1111", 0 + 2, arroz, feijao) + file("e", None, 3, arroz)
    got = landing_audit.audit_landing(spark.createDataFrame(pages, PAGE_PARTS), spark.createDataFrame(rows, schemas.RAW_RECEIPT_ROWS))
    assert sorted(map(tuple, got.collect())) == [
        ("1111", "a", 2, 2, "same"), ("2222", "c", 2, 1, "different"), ("3333", None, 2, 0, "not_landed"), ("4444", "d", 0, 0, "same"),
        ("5555", None, 0, 0, "not_landed"),
    ]


def test_pack_sizes(spark):
    known = [
        ("UN", "ARROZ 5KG", "KG", 5), ("UN", "suco 1 5L", "L", 1.5), (" kg ", "PAO 50G", "KG", 1), ("UN", "LEITE 2 500ML", "L", 0.5), ("UN", "CAFE 250 g", "KG", 0.25),
        ("UN", "KIT 2KG + 500G", "KG", 0.5), ("UN", "OLEO 0,9L", "L", 0.9), ("UN", "0G", None, None), ("UN", "10GB", None, None), (None, None, None, None), ("UN", "KG", None, None),
    ]
    rows = spark.createDataFrame([(i, u, d) for i, (u, d, _, _) in enumerate(known)], "i int, unidade string, descricao string")
    got = rows.select("i", pack_sizes.pack_size(F.col("unidade"), F.col("descricao")).alias("p")).orderBy("i").select("p.medida", F.col("p.tamanho").cast("double")).collect()
    assert [tuple(r) for r in got] == [(m, s) for _, _, m, s in known]
