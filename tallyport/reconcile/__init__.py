"""Mirror reconciliation: compare the home and partner countries' reports of the same trade."""
