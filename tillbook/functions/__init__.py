"""Column expressions for CSV parsing, time-zone-independent arithmetic, monetary calculations and naming rules."""
