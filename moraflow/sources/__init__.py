"""Readers and writers of the stored tables and raw report workbooks."""
