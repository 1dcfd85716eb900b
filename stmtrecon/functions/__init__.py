"""Column expressions: outcome codes, decision rules and text helpers."""
