"""Jobs: loads and reports composed from operators, each runnable on a folder of tables."""
