"""Generic DataFrame operators.  They take column names and know nothing of
movies; the plans supply the catalog's rules."""
