"""Key columns that define the grain of every per-customer feature."""

CUSTOMER_PERIOD = ["period", "customer_id"]
