"""Reliability engineering: repairs, time between repairs and sensor readings before and after them."""
