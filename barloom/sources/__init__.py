"""Readers and writers for feed tables, vendor files, formatted exports and tables that support upserts."""
