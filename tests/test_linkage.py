"""Products recognised under the names of different stores, judged by barcodes the matching never sees."""

import pytest
from pyspark.sql import functions as F

from recibo.operators import linkage


def _groups(df):
    """The listings of each group, whatever the groups are called."""
    return sorted(tuple(sorted(r[0])) for r in df.groupBy("grupo").agg(F.collect_list("listing_id")).select("collect_list(listing_id)").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_groups_agree_with_hidden_barcodes(spark, data_dir, folder):
    listings = spark.read.parquet(f"{data_dir}/{folder}/store_products.parquet")
    found = linkage.match_store_products(listings.withColumn("ean", F.lit(None).cast("string"))).cache()
    assert found.count() == listings.count()
    quality = linkage.pair_quality(found, listings).first()
    assert quality["precision"] >= 0.9 and quality["recall"] >= 0.8
    assert found.filter("probabilidade < 0 OR probabilidade > 1 OR probabilidade IS NULL").isEmpty()
    cheapest = found.join(listings, "listing_id").groupBy("grupo").agg(
        F.min(F.struct("valor_unitario", "cnpj")).alias("best"), F.max("menor_preco").alias("price"), F.max("cnpj_menor_preco").alias("store")
    )
    assert cheapest.filter("best.valor_unitario != price OR best.cnpj != store").isEmpty()


def test_case_accents_spaces_and_row_order_do_not_matter(spark, small):
    listings = spark.read.parquet(f"{small}/store_products.parquet")
    odd = F.concat(F.lit("  "), F.replace(F.replace(F.lower("descricao"), F.lit(" "), F.lit("   ")), F.lit("a"), F.lit("ã")), F.lit(" "))
    changed = listings.withColumn("descricao", odd).orderBy(F.desc("valor_unitario"))
    assert _groups(linkage.match_store_products(changed)) == _groups(linkage.match_store_products(listings))


def test_pack_sizes_and_words(spark):
    rows = [
        ("CAFE TORR. BRITER 0,500KG", "UN", "500 G", ["CAFE", "TORR", "BRITER"]), ("cafe briter 500 gr", "UN", "500 G", ["CAFE", "BRITER"]),
        ("OVOS BRANCOS LEMA C/30", "UN", "30 UN", ["OVOS", "BRANCOS", "LEMA"]), ("OVOS LEMA DUZIA", None, "12 UN", ["OVOS", "LEMA"]),
        ("SUCO UVA 1.5 L", "UN", "1500 ML", ["SUCO", "UVA"]), ("BANANA PRATA", "kg ", "KG", ["BANANA", "PRATA"]), ("ARROZ TIPO 1", "UN", None, ["ARROZ", "TIPO", "1"]),
        (None, None, None, []), (" ", "UN", None, []),
    ]
    df = spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(rows)], "i int, d string, u string")
    got = df.select("i", linkage.pack_size(F.col("d"), F.col("u")), linkage.name_words(F.col("d"))).orderBy("i").collect()
    assert [(r[1], r[2]) for r in got] == [r[2:] for r in rows]


def test_a_listing_without_a_size_joins_the_group_of_the_nearest_price(spark):
    # Made-up listings of one product in two sizes.
    rows = [(1, "CAFE TORRADO LEMA 500G", 20.0), (2, "LEMA CAFE TORR 0,5KG", 21.0), (3, "CAFE TORRADO LEMA 1KG", 39.0), (4, "CAFE TORRA LEMA 1000G", 40.0), (5, "CAFE TORRADO LEMA", 38.0), (6, None, 1.0), (7, "", 1.0)]
    listings = spark.createDataFrame([(i, "1", "1", d, "UN", v, None, None) for i, d, v in rows], "listing_id long, cnpj string, codigo string, descricao string, unidade string, valor_unitario double, ean string, updated_at timestamp_ntz")
    found = {r.listing_id: r.grupo for r in linkage.match_store_products(listings).collect()}
    assert found[5] == found[3] == found[4] != found[1] == found[2]
    assert len({found[6], found[7], found[1], found[3]}) == 4
    assert linkage.match_store_products(listings.limit(0)).count() == 0


def test_match_weights_recover_a_known_mixture():
    # 1,000 matches that mostly agree and 3,000 other pairs that mostly do not.
    def share(pattern, chances):
        out = 1.0
        for level, chance in zip(pattern, chances):
            out *= chance if level else 1 - chance
        return out

    patterns = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    matches = {p: 1000 * share(p, (0.95, 0.9, 0.8)) for p in patterns}
    others = {p: 3000 * share(p, (0.1, 0.2, 0.3)) for p in patterns}
    fitted = linkage.fit_match_weights([(p, round(matches[p] + others[p])) for p in patterns])
    for p in patterns:
        assert fitted[p] == pytest.approx(matches[p] / (matches[p] + others[p]), abs=0.05)


def test_pairs_grow_with_the_names_of_a_block(spark):
    names = spark.range(3000).select(
        F.col("id").alias("name"), F.array(F.lit("CAFE"), F.lit("LEMA")).alias("words"), F.lit("LEMA").alias("brand"),
        F.concat("id", F.lit(" G")).alias("size"), F.lit(1.0).alias("price"),
    )
    assert linkage.match_names(names, neighbours=5).count() <= 5 * 3000
