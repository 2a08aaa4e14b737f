"""Travel, visit and money networks derived from a graph of claims extracted from documents.

Each claim has edges to its actor and target entities, location, topic cluster and tags.
RELATED_TO edges link the entities directly and store the claim's action.
"""
