"""Landing folders, table reads and the database sink's statement."""

from recibo import schemas
from recibo.sources import jdbc
from recibo.sources.tables import append_table, scan_table

ROWS = "source_file string, row_pos long, titulo string, valor string, cell_0 string, cell_1 string, cell_2 string, cell_3 string"


def _raw(spark):
    # Made-up landed rows with commas, quotes, a newline and nulls.
    return spark.createDataFrame(
        [
            ("a-shopping.csv", 0, "Nome", 'Loja "Boa", Ltda', 'Suco, uva (Código: 7)', "Qtde: 1", "UN: un", "R$ 1,00"),
            ("a-shopping.csv", 1, "Obs", "linha1\nlinha2", None, None, None, None),
            ("a-shopping.csv", 2, None, None, "Pão (Código: 8)", "Qtde: 2", "UN: kg", "R$ 2,50"),
            ("b-shopping.csv", 0, "Nome", "Outra", None, None, None, None),
        ],
        ROWS,
    )


def test_scan_table_missing_path_is_empty(spark, scratch):
    df = scan_table(spark, f"{scratch}/nothing", schemas.PRODUCTS, ["uid", "codigo", "ean"])
    assert df.count() == 0 and df.columns == ["uid", "codigo", "ean"]


def test_append_table_skips_empty_batch(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1,)], "a int")
    assert not append_table(df.limit(0), path)
    assert append_table(df, path) and append_table(df, path)
    assert spark.read.parquet(path).count() == 2


def test_merge_statement():
    sql = jdbc.merge_statement("serving_market", "STAGE_1", ["cnpj", "uf", "updated_at"], ["cnpj"],
                               ["uf", "updated_at"], key_type="VARCHAR(64)")
    assert sql == (
        'MERGE INTO serving_market t USING STAGE_1 s ON t."cnpj" = CAST(s."cnpj" AS VARCHAR(64)) '
        'WHEN MATCHED THEN UPDATE SET "uf" = s."uf", "updated_at" = s."updated_at" '
        'WHEN NOT MATCHED THEN INSERT ("cnpj", "uf", "updated_at") '
        'VALUES (CAST(s."cnpj" AS VARCHAR(64)), s."uf", s."updated_at")'
    )
