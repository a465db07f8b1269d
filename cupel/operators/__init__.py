"""Generic DataFrame transformations that take column names as arguments and do not depend on the transaction schema."""
