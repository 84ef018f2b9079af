"""Data quality audits for dropped records, nulled values, duplicates and inconsistencies in a load."""
