"""DataFrame transformations. Nothing in this package modifies a warehouse table.

Data may be heavily skewed: one processor, machine, search or duplicate row can make up a third of
a table. Rows are therefore aggregated before shuffling, windows run over aggregates rather than
raw runs, and joins against unaggregated rows use :func:`chipledger.operators.joins.lookup`.
"""
