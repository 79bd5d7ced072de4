"""The trip warehouse: staging, dimensions, facts, marts and reports."""
