"""Models trained on a staged log."""
