"""Jobs that write: warehouse tables, the hourly archive, ingest and the
refresh cycle. Each writes through DataFrameWriter or catalog SQL and returns
what it wrote, read back."""
