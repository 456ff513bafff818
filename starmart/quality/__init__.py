"""Data quality audits that explain what the loads drop, reject or silently convert to null."""
