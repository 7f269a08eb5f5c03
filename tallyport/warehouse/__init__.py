"""Star schema lookup data and transformations from staged rows to dimension and fact tables."""
