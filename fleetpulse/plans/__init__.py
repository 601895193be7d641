"""End-to-end jobs over stored tables.  Each job takes the folder holding its
input tables (``<name>.parquet``) and, where it writes, an output folder."""
