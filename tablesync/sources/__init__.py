"""Sources: declared-schema table scans, run windows and slices, API payloads, the
text ledger and the typed landing of extracts."""
