"""Readers and writers of table folders, snapshots and external databases."""
