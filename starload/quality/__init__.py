"""Data quality audits and reconciliations for records that loads dropped, missed or corrupted."""
