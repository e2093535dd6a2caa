"""Readers and writers: shop tables, order and catalog files, the fact table."""
