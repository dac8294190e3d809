"""Phrase, date and keyword search over events and news."""
