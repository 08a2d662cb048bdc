"""Core transformations: functions that take a `Database` or DataFrames and return DataFrames.

Operators do not publish output. A foreign key is valid (*known*) if it is non-null and exists in the referenced table.
String comparisons are sensitive to case, whitespace and Unicode normalization unless an operator states otherwise.
"""
