"""The retail warehouse: feed declarations, vault model, runs, marts and jobs."""
