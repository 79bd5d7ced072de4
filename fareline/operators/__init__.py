"""Generic DataFrame operators used by the trip models, reports and streams."""
