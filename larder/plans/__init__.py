"""Multi-step workflows that write tables: pipeline stages, audits, merges and releases."""
