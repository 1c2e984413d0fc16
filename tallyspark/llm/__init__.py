"""Operators that prepare training text: deduplication, filtering, labelling and tokenising."""
