"""An order data warehouse on Spark: ingests a paginated JSON API into a validated star schema for reporting."""

__version__ = "0.1.0"
