"""Generic DataFrame -> DataFrame steps over records, tables, joins, pivots and profiles."""
