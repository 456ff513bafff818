"""Full-reload jobs: API responses to bronze, bronze to silver, and silver to the gold star schema."""
