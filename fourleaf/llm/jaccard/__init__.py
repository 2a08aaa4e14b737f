"""Exact Jaccard self-join of documents on word shingles, using signature trees. The entry points are in `join`."""
