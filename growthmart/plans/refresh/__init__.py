"""Store-to-warehouse ETL: extract, clean, and build the star schema."""
