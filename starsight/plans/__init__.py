"""Jobs over a folder of tables, warehouse loads and publication, incremental state."""
