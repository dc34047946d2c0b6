"""Reusable DataFrame operators. They do no file I/O and are independent of storage location."""
