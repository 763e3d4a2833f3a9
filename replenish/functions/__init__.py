"""Column expressions: date parsing, calendar fields, rounding, error metrics, inventory formulas."""
