"""Generic DataFrame operators that are independent of the grocery domain."""
