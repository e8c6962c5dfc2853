"""The daily batch pipeline: raw files to bronze, silver, gold and the warehouse."""
