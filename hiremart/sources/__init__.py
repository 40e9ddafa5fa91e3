"""Readers and writers for the posting feed, warehouses, snapshots and scratch tables."""
