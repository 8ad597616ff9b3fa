"""Writers for Parquet tables, text files and relational databases."""
