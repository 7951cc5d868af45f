"""Column expressions shared by the operators (text rules, label handling)."""
