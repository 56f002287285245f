"""Column expressions written as Spark SQL text: free-text grammars and JSON values."""
