"""Column expressions shared by the operators: exact rounding, time
conversion, spending segments and the event contracts."""
