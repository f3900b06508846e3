"""Streaming maintenance of the daily facts, stock, payment check and date dimension."""
