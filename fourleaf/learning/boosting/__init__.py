"""Gradient boosting internals for `learning.trees`.

Spark ML fits the tree structures (`shapes`). `residuals` stores the state of all models in one narrow table,
separate from the features, and `rounds` fits each tree's leaf values to the loss functions in `losses`.
"""
