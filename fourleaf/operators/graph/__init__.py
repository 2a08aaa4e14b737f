"""Graph algorithms on DataFrames.

The algorithms take `links`, an edge list of (network, node, neighbor, weight) rows with every edge in
both directions. They process all networks in the table at once, with one join per iteration, and
checkpoint to the shared directory after each iteration to truncate the lineage.
"""
