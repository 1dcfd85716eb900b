"""End-to-end jobs: the final and legacy reconciliation runs, the strict run,
migration, ingestion and history replay."""
