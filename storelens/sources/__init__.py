"""Readers and writers: fixed-schema table loads, the catalog, saved reports."""
