"""Data quality reports on the deliveries and on the rows that are dropped or duplicated in the star schema as a result."""
