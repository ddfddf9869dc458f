"""Reusable warehouse operators: loads, vault loaders, snapshots and checks."""
