"""Sources and sinks: archive day files, CSV, Parquet stores."""
