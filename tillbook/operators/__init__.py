"""Generic DataFrame operators, independent of the retail schema."""
