"""Column layout of the typed sales tables."""

SALES_COLUMNS = ["order_id", "sale_date", "customer_id", "product_id", "product",
                 "quantity", "amount", "region", "channel", "_ingest_ts", "_source_file"]
