"""On-time report ingestion: loading, validation, date parsing, splitting and revisions."""
