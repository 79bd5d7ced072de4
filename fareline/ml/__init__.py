"""Machine learning on trips: the tip regression."""
