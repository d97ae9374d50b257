"""Non-blocking data quality checks that report issues in the raw tables and models."""
