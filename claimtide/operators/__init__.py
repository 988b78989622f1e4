"""Generic DataFrame operators, parameterised by columns and rules, with no claim-specific logic."""
