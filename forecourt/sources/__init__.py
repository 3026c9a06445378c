"""Readers and writers: tables, archives, CSV files, JPEG files and shared storage."""
