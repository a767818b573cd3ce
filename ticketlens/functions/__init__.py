"""Column expressions, all evaluated in the JVM.

Each function takes a column name in SQL syntax and returns a Column. For example,
``requester.email`` accesses a struct field, and names with spaces need backticks.
"""
