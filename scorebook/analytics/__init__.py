"""Baseball statistics derived from a staged log."""
