"""Operators that turn a crawl into training text: extraction, filters, de-duplication, packing."""
