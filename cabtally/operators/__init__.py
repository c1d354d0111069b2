"""Generic DataFrame operators, independent of the trip schema."""
