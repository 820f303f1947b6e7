"""General-purpose DataFrame operators that Spark does not provide.

They contain no business logic. Each one documents how it handles data skew, so that a single hot
key, such as a crawler or a shared account, does not end up in one task.
"""
