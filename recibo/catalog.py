"""Named jobs over a dataset folder.

Each function takes a session and the folder that holds the pipeline's
tables (``<name>.parquet`` per table) and returns the job's result as a
DataFrame.  Jobs that write (merges, loads, streams) work under a fresh
folder in the session's ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from recibo import schemas, session
from recibo.operators import (
    categorize, cells, cleaning, extract, forecast, identity, landing_audit, linkage, merge, model, pack_sizes, price_history, price_level, quality, receipt_checks, reports, spend, stores,
)
from recibo.plans import incremental, jobs, layers, load, quality_report, summaries
from recibo.plans import refresh as full_refresh
from recibo.plans.incremental import MarkStore
from recibo.plans.layers import TrustedPaths
from recibo.plans.load import ServingPaths
from recibo.sources import documents
from recibo.sources.tables import dataset_path, read_dataset_table, replace_table, scan_table

# Batch time stamped by jobs run from this catalog, so reruns give equal rows.
DEFAULT_BATCH_TIME = datetime(2026, 2, 1)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_dataset_table(spark, root, n) for n in names]


# --- reports -----------------------------------------------------------------

def purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every receipt line with its product, header and store."""
    return reports.purchases(*_tables(spark, root, "shopping", "products", "nfe_information", "market"))


def _purchase_prices(spark: SparkSession, root: str, columns: tuple[str, ...] = reports.PRICE_COLUMNS) -> DataFrame:
    """The purchase columns the price reports read."""
    return reports.purchases(
        *_tables(spark, root, "shopping", "products", "nfe_information", "market"), columns=columns
    )


def price_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Price range of each product per store name."""
    return reports.price_by_market(_purchase_prices(spark, root))


def savings_per_receipt(spark: SparkSession, root: str) -> DataFrame:
    """What each receipt cost, and what it would cost at the lowest latest prices of any store."""
    return reports.savings_per_receipt(*_tables(spark, root, "shopping", "products", "nfe_information", "market"))


def price_trend_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price range of each product across all stores."""
    rows = reports.purchases(
        *_tables(spark, root, "shopping", "products", "nfe_information", "market"),
        columns=("descricao", "ean", "mercado", "valor_unitario", "mes_compra"),
    )
    return reports.price_trend_by_product(rows)


def store_price_level(spark: SparkSession, root: str) -> DataFrame:
    """How expensive each store is overall, allowing for the products bought there."""
    session.ensure_checkpoint_dir(spark)
    return price_level.store_price_level(_purchase_prices(spark, root, price_level.PRICE_LEVEL_COLUMNS))


def cheapest_market_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Store names where each product's lowest price was paid."""
    return reports.cheapest_market_per_product(price_by_market(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile price per product and store."""
    return reports.approx_price_quantiles(_purchase_prices(spark, root))


def spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity and spend per category and product type."""
    return reports.spend_by_category(*_tables(spark, root, "shopping", "products"))


def recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Repeat purchases per description."""
    return reports.recurrence(read_dataset_table(spark, root, "shopping"))


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct receipts and spend per month and store name."""
    return reports.monthly_spend(*_tables(spark, root, "shopping", "nfe_information", "market"))


def approx_monthly_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct receipts and exact spend per month and store name."""
    return reports.approx_monthly_receipts(*_tables(spark, root, "shopping", "nfe_information", "market"))


def average_per_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Receipt total per line, ordered by issue time."""
    return reports.average_per_purchase(*_tables(spark, root, "shopping", "nfe_information"))


def compare_with_past_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Per line: earlier purchases of the product, its lowest earlier price and where it was paid."""
    return price_history.compare_with_past_purchases(_purchase_prices(spark, root, price_history.HISTORY_COLUMNS))


def price_index_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly index of the prices paid for products bought again."""
    return price_history.price_index_by_month(_purchase_prices(spark, root, price_history.INDEX_COLUMNS))


def reconcile_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Each receipt's printed total against the sum of its lines."""
    return receipt_checks.reconcile_receipts(*_tables(spark, root, "shopping", "nfe_information"))


def correct_misread_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its quantity, repaired where the decimal comma was lost."""
    return receipt_checks.correct_misread_quantities(*_tables(spark, root, "shopping", "nfe_information"))


def forecast_next_purchase(spark: SparkSession, root: str) -> DataFrame:
    """When each product will be bought again and how much of it, with the forecast's past error."""
    return forecast.forecast_next_purchase(read_dataset_table(spark, root, "shopping"))


def price_per_measure(spark: SparkSession, root: str) -> DataFrame:
    """Latest price per kilo or litre of each product at each store, whatever the pack size."""
    return pack_sizes.price_per_measure(_purchase_prices(spark, root, pack_sizes.MEASURE_COLUMNS))


def spend_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Spend of everything, each category, subcategory and product, with its share of the level above."""
    return spend.spend_drilldown(_purchase_prices(spark, root, spend.DRILLDOWN_COLUMNS))


def rolling_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Spend, receipts and products of the last twelve months, per month and store, from stored monthly parts."""
    work = session.work_dir(spark, "rolling-year")
    tables = _tables(spark, root, "shopping", "products", "nfe_information", "market")
    summaries.refresh_monthly_parts(spark, *tables, f"{work}/parts", MarkStore(spark, f"{work}/marks"))
    return spend.rolling_year_report(scan_table(spark, f"{work}/parts", summaries.MONTHLY_PARTS))


def store_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each store's name, state registration and state stayed the same, in a new table."""
    work = session.work_dir(spark, "store-history")
    headers = read_dataset_table(spark, root, "cleaned_headers")
    summaries.refresh_store_history(spark, headers, f"{work}/history", MarkStore(spark, f"{work}/marks"))
    return scan_table(spark, f"{work}/history", summaries.STORE_HISTORY)


def store_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each receipt's store as it was called on the day of purchase."""
    receipts, headers, market = _tables(spark, root, "nfe_information", "cleaned_headers", "market")
    return stores.store_at_purchase(receipts, stores.store_history(headers), market)


# --- requests ------------------------------------------------------------------

def fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each pasted key or URL validated, with its key and the URL to fetch."""
    return cells.fetch_requests(read_dataset_table(spark, root, "access_requests"))


def resolve_access_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each pasted value's 44-digit key, or why it has none."""
    return cells.resolve_access_keys(read_dataset_table(spark, root, "access_requests"))


def build_lookup_urls(spark: SparkSession, root: str) -> DataFrame:
    """The URL to fetch for each resolvable request."""
    return cells.build_lookup_urls(read_dataset_table(spark, root, "access_requests"))


# --- cell parsers over landed raw rows -------------------------------------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_dataset_table(spark, root, "raw_receipt_rows")


def split_description_code(spark: SparkSession, root: str) -> DataFrame:
    """Description and store code of each raw row's first item cell."""
    return cells.split_description_code(_raw(spark, root))


def parse_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Quantity of each raw row's second item cell (digits and dots, dot as decimal point)."""
    return cells.parse_quantity(_raw(spark, root))


def parse_unit(spark: SparkSession, root: str) -> DataFrame:
    """Unit of each raw row's third item cell (after the last colon, upper-cased)."""
    return cells.parse_unit(_raw(spark, root))


def parse_item_price(spark: SparkSession, root: str) -> DataFrame:
    """Unit price of each raw row's fourth item cell (Brazilian format)."""
    return cells.parse_item_price(_raw(spark, root))


def parse_currency(spark: SparkSession, root: str) -> DataFrame:
    """Header money amounts of raw rows as numbers, sign kept."""
    return cells.parse_currency(_raw(spark, root))


def digits_only(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids and receipt keys of raw rows reduced to their digits."""
    return cells.digits_only(_raw(spark, root))


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Header labels of raw rows folded to lower-case ASCII."""
    return cells.normalize_labels(_raw(spark, root))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Issue times of raw rows parsed day-first into zone-less timestamps."""
    return cells.parse_timestamps(_raw(spark, root))


def raw_file_name(spark: SparkSession, root: str) -> DataFrame:
    """Raw file name each issue time gives (issue second plus the receipt suffix)."""
    return cells.raw_file_name(_raw(spark, root))


def ascii_upper(spark: SparkSession, root: str) -> DataFrame:
    """Store names of cleaned headers folded to upper-case ASCII."""
    return cells.ascii_upper_names(read_dataset_table(spark, root, "cleaned_headers"))


# --- hash ids ---------------------------------------------------------------------

def product_uid(spark: SparkSession, root: str) -> DataFrame:
    """Hash id of each distinct (code, description) of cleaned lines."""
    return cells.product_uids(read_dataset_table(spark, root, "cleaned_items"))


def item_uid(spark: SparkSession, root: str) -> DataFrame:
    """Hash id of each cleaned line."""
    return cells.item_uids(read_dataset_table(spark, root, "cleaned_items"))


def row_hash(spark: SparkSession, root: str) -> DataFrame:
    """Generic row hash of each store's name, state and state registration."""
    return cells.store_row_hash(read_dataset_table(spark, root, "market"))


# --- per-file cleaning ------------------------------------------------------------------

def lookup_label(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file, the first issue-date and key values."""
    return cleaning.lookup_label(_raw(spark, root))


def pivot_header(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file, its 16 header values as text."""
    return cleaning.pivot_header(cleaning.latest_landing(_raw(spark, root)))


def filter_valid_files(spark: SparkSession, root: str) -> DataFrame:
    """Each landed receipt file: accepted for line cleaning, or why not."""
    return cleaning.filter_valid_files(_raw(spark, root))


def filter_valid_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose five item fields all parse."""
    return cleaning.filter_valid_items(_raw(spark, root))


def filter_valid_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's header: accepted, or the fields missing after casting."""
    return cleaning.filter_valid_headers(_raw(spark, root))


def index_items(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based line number of each valid item row within its file."""
    return cleaning.index_items(_raw(spark, root))


def stamp_audit(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Valid item lines stamped with a fixed batch time."""
    return cleaning.stamp_audit(cleaning.filter_valid_items(_raw(spark, root)), batch_time).select(
        "source_file", "row_pos", "created_at", "updated_at"
    )


def new_files_only(spark: SparkSession, root: str) -> DataFrame:
    """Landed receipt files not yet in the cleaned lines table."""
    return cleaning.new_files_only(_raw(spark, root), read_dataset_table(spark, root, "cleaned_items"))


# --- model ----------------------------------------------------------------------------------

def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned headers reduced to one row per store tax id."""
    return model.latest_header_per_store(read_dataset_table(spark, root, "cleaned_headers")).select(
        "cnpj", "nome", "uf", "data_emissao", "source_file"
    )


def category_lookup_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The category workbook reduced to one row per description."""
    return model.category_lookup_dedup(read_dataset_table(spark, root, "category_lookup"))


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (description, code) pairs of cleaned lines."""
    return model.distinct_products(read_dataset_table(spark, root, "cleaned_items"))


def count_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct line ids and surplus rows of the line table."""
    return model.count_duplicate_keys(read_dataset_table(spark, root, "shopping"), "uid")


def extract_xml_products(spark: SparkSession, root: str) -> DataFrame:
    """Code and barcode fields of every product element of well-formed invoice XML."""
    return documents.extract_xml_products(read_dataset_table(spark, root, "invoice_xml"))


def select_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Valid (code, barcode) pairs of invoice products, with the cEANTrib fallback."""
    return model.select_barcodes(extract_xml_products(spark, root))


def latest_barcode(spark: SparkSession, root: str) -> DataFrame:
    """Per product code, the barcode of its last invoice element."""
    return model.latest_barcode(select_barcodes(spark, root))


def join_categories(spark: SparkSession, root: str) -> DataFrame:
    """Products with workbook categories by exact description."""
    return model.join_categories(*_tables(spark, root, "products", "category_lookup"))


def join_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Products with the invoice barcode of their exact code."""
    return model.join_barcodes(read_dataset_table(spark, root, "products"), latest_barcode(spark, root))


def backfill_barcodes(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """A serving copy of the products with barcodes from invoice XML set where missing or different."""
    barcodes = model.barcode_map(read_dataset_table(spark, root, "invoice_xml"), batch_time)
    out = model.backfill_barcodes(read_dataset_table(spark, root, "products"), barcodes, batch_time)
    serving = f"{session.work_dir(spark, 'backfill')}/products"
    out.write.parquet(serving)
    return spark.read.parquet(serving).select("uid", "codigo", "ean", "updated_at", "changed")


# --- page extraction ---------------------------------------------------------------------------

def _page_parts(spark: SparkSession, root: str) -> DataFrame:
    return documents.page_parts(read_dataset_table(spark, root, "receipt_pages"))


def extract_item_rows(spark: SparkSession, root: str) -> DataFrame:
    """Item table rows of each receipt page, as cleaned cell texts."""
    return extract.extract_item_rows(_page_parts(spark, root))


def extract_header_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Header label/value pairs of each receipt page."""
    return extract.extract_header_pairs(_page_parts(spark, root))


def extract_page_key(spark: SparkSession, root: str) -> DataFrame:
    """The printed access key text of each receipt page."""
    return extract.extract_page_key(_page_parts(spark, root))


def zip_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Header pairs beside item rows of each page, aligned by position."""
    return extract.zip_raw_rows(_page_parts(spark, root))


def audit_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed receipt page checked against the raw file it became."""
    parts = documents.page_parts(read_dataset_table(spark, root, "landed_pages")).checkpoint()
    return landing_audit.audit_landing(parts, read_dataset_table(spark, root, "raw_receipt_rows"))


# --- quality ------------------------------------------------------------------------------------

def _model_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_dataset_table(spark, root, n) for n in ("market", "nfe_information", "products", "shopping")}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated primary keys of the four model tables."""
    return quality.check_primary_keys(_model_tables(spark, root))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids, states and receipt keys of the wrong length."""
    return quality.check_lengths(_model_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Headers without a store and lines without a header or product."""
    return quality.check_foreign_keys(_model_tables(spark, root))


def conform_serving_types(spark: SparkSession, root: str) -> DataFrame:
    """Trusted lines cast to serving types, with ``fits`` for overflow."""
    lines = read_dataset_table(spark, root, "shopping").select(
        "uid", "item_index", "quantidade", "valor_unitario", "reference_date"
    )
    return merge.conform(lines, schemas.SERVING_SHOPPING)


# --- cleaning jobs ------------------------------------------------------------------------------

def clean_items(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Clean every landed receipt file into lines, appended to a new table."""
    work = session.work_dir(spark, "clean-items")
    jobs.clean_new_items(spark, _raw(spark, root), f"{work}/items", f"{work}/rejects", batch_time)
    return scan_table(spark, f"{work}/items", schemas.CLEANED_ITEMS)


def clean_headers(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Clean every landed receipt file into one header, appended to a new table."""
    work = session.work_dir(spark, "clean-headers")
    jobs.clean_new_headers(spark, _raw(spark, root), f"{work}/headers", f"{work}/rejects", batch_time)
    return scan_table(spark, f"{work}/headers", schemas.CLEANED_HEADERS)


def raw_receipts(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Fetched pages turned into raw receipt files and the same rows in a new table."""
    work = session.work_dir(spark, "raw-receipts")
    jobs.land_raw_receipts(
        spark, read_dataset_table(spark, root, "receipt_pages"), f"{work}/raw", f"{work}/rejects", batch_time,
        folder=f"{work}/files",
    )
    return cleaning.latest_landing(scan_table(spark, f"{work}/raw", schemas.RAW_RECEIPT_ROWS)).drop("landed_at")


# --- trusted layer ------------------------------------------------------------------------------

def _trusted_run(spark: SparkSession, name: str) -> tuple[TrustedPaths, MarkStore]:
    paths = TrustedPaths(session.work_dir(spark, name))
    return paths, MarkStore(spark, paths.marks)


def trusted_market(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Trusted stores built from all cleaned headers into a new table."""
    paths, marks = _trusted_run(spark, "trusted-market")
    layers.refresh_market(spark, read_dataset_table(spark, root, "cleaned_headers"), paths.table("market"),
                          marks, batch_time)
    return scan_table(spark, paths.table("market"), schemas.MARKET)


def trusted_headers(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Trusted receipt headers built from all cleaned headers into a new table."""
    paths, marks = _trusted_run(spark, "trusted-headers")
    layers.refresh_headers(spark, read_dataset_table(spark, root, "cleaned_headers"),
                           paths.table("nfe_information"), marks, batch_time)
    return scan_table(spark, paths.table("nfe_information"), schemas.NFE_INFORMATION)


def trusted_products(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Trusted products built from cleaned lines, the workbook and invoice barcodes."""
    paths, marks = _trusted_run(spark, "trusted-products")
    barcodes = model.barcode_map(read_dataset_table(spark, root, "invoice_xml"), batch_time)
    layers.refresh_products(
        spark, read_dataset_table(spark, root, "cleaned_items"),
        read_dataset_table(spark, root, "category_lookup"), barcodes, paths.table("products"), marks, batch_time,
    )
    return scan_table(spark, paths.table("products"), schemas.PRODUCTS)


def trusted_items(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Trusted lines with hash ids built from cleaned lines into a new table."""
    paths, marks = _trusted_run(spark, "trusted-items")
    layers.refresh_items(spark, read_dataset_table(spark, root, "cleaned_items"), paths.table("shopping"),
                         marks, batch_time)
    return scan_table(spark, paths.table("shopping"), schemas.SHOPPING)


def enrich_barcodes(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Barcode map from invoice XML merged into a new barcode table, and
    applied to a serving copy of the products."""
    work = session.work_dir(spark, "enrich-barcodes")
    serving = f"{work}/serving_products"
    replace_table(read_dataset_table(spark, root, "products"), serving)
    layers.enrich_barcodes(spark, read_dataset_table(spark, root, "invoice_xml"), f"{work}/barcodes",
                           batch_time, serving_products=serving)
    return scan_table(spark, f"{work}/barcodes", schemas.BARCODES)


def read_incremental(spark: SparkSession, root: str, mark: datetime = datetime(2024, 6, 30, 23, 59, 59)) -> DataFrame:
    """Cleaned lines created after a saved mark, with the next mark on every row."""
    work = session.work_dir(spark, "read-incremental")
    marks = MarkStore(spark, f"{work}/marks")
    marks.set("reader", mark)
    saved = marks.get("reader")
    rows = incremental.read_incremental(read_dataset_table(spark, root, "cleaned_items"), "created_at", saved)
    upto = incremental.next_mark(rows, "created_at", saved)
    return rows.withColumn("next_mark", F.lit(upto).cast("timestamp_ntz"))


# --- serving loads --------------------------------------------------------------------------------

def _load_through(spark: SparkSession, root: str, last: str) -> DataFrame:
    """Load the trusted tables, parents first, up to ``last``; return it."""
    paths = ServingPaths(session.work_dir(spark, f"load-{last}"))
    order = [t.name for t in load.LOAD_ORDER]
    wanted = order[: order.index(last) + 1]
    needed = {"market": (), "nfe_information": ("market",), "products": (), "shopping": ("nfe_information", "products", "market")}
    names = [n for n in wanted if n == last or n in needed[last]]
    trusted = {n: read_dataset_table(spark, root, n) for n in names}
    load.load_all(spark, trusted, paths, names)
    return scan_table(spark, paths.table(last), load.LOAD_BY_NAME[last].serving_schema)


def load_market(spark: SparkSession, root: str) -> DataFrame:
    """Trusted stores loaded into a new serving table."""
    return _load_through(spark, root, "market")


def load_headers(spark: SparkSession, root: str) -> DataFrame:
    """Trusted headers loaded into a new serving table after their stores."""
    return _load_through(spark, root, "nfe_information")


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Trusted products loaded into a new serving table."""
    return _load_through(spark, root, "products")


def load_items(spark: SparkSession, root: str) -> DataFrame:
    """Trusted lines loaded into a new serving table after stores, headers and products."""
    return _load_through(spark, root, "shopping")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and rules broken per table, counted while new serving tables are loaded."""
    counts = load.load_all(spark, _model_tables(spark, root), ServingPaths(session.work_dir(spark, "load-audit")), audit=True)
    rows = [(name, *[found[c] for c in load.AUDIT_COUNTS]) for name, found in counts.items()]
    return spark.createDataFrame(rows, ", ".join(["tabela string", *[f"{c} long" for c in load.AUDIT_COUNTS]]))


def scan_table_query(spark: SparkSession, root: str) -> DataFrame:
    """Products read with a column list (a missing table reads empty)."""
    return scan_table(spark, dataset_path(root, "products"), schemas.PRODUCTS, ["uid", "codigo", "ean"])


# --- product analytics ----------------------------------------------------------------------------

def product_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Products linked by shared barcode or description, transitively."""
    session.ensure_checkpoint_dir(spark)
    return identity.product_identity_groups(read_dataset_table(spark, root, "products"))


def match_store_products(spark: SparkSession, root: str) -> DataFrame:
    """Listings that name the same product in different stores, without barcodes, and who sells it cheapest."""
    session.ensure_checkpoint_dir(spark)
    return linkage.match_store_products(read_dataset_table(spark, root, "store_products"))


def store_match_quality(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the product groups, measured with the barcodes that matching never sees."""
    listings = read_dataset_table(spark, root, "store_products")
    return linkage.pair_quality(match_store_products(spark, root), listings)


def predict_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Suggested category for products the category workbook does not cover."""
    return categorize.predict_product_category(*_tables(spark, root, "products", "category_lookup"))


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Everything set aside from pages to serving, with reasons."""
    return quality_report.reject_report(
        pages=read_dataset_table(spark, root, "receipt_pages"),
        raw=_raw(spark, root),
        tables=_model_tables(spark, root),
    )


def receipt_refresh(spark: SparkSession, root: str, batch_time: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The whole run from pages, invoice XML and workbook to the serving
    tables; returns the row count of every table it wrote."""
    work = session.work_dir(spark, "receipt-refresh")
    return full_refresh.refresh(
        spark,
        pages=read_dataset_table(spark, root, "receipt_pages"),
        invoice_xml=read_dataset_table(spark, root, "invoice_xml"),
        lookup=read_dataset_table(spark, root, "category_lookup"),
        root=work,
        batch_time=batch_time,
    )
