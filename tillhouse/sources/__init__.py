"""Storage I/O: raw directories, layer tables, versions, the warehouse and the SQL catalog."""
