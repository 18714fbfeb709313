"""Receipt analytics on Spark: from fetched e-receipt pages and invoice XML to
clean store, receipt, product and line tables, incremental refreshes, quality
checks and price and spend reports.  See ``recibo.catalog`` for every job."""
