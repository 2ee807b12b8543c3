"""Readers and writers of the stored tables and CSV ledgers."""
