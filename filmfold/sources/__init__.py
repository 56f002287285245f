"""Readers with declared schemas, JDBC and CSV sinks, and the restartable batched load."""
