"""The film catalogue pipeline and the named jobs built on it, each a function of (spark, data_dir)."""
