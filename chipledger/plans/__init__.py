"""Pipeline jobs that read pages or tables, apply operators, and write in a crash-safe order.

Every job can be rerun after an interruption at any point and produces the same tables as an
uninterrupted run.
"""
