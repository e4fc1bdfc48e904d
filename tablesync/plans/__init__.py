"""Composite dataflows: cleaning an extract, reconciling it with the ledger,
finishing rows for export, publishing to the warehouse and one whole sync run."""
