"""Analytical reports over the star schema and the bronze layer."""
