"""Evaluation, post-processing and blending of revenue predictions from multiple models.

The 'oof' split holds out-of-fold predictions for labelled customers and is used for all fitting.
The 'score' split holds predictions for unlabelled customers. Throughout this package, `p` is the
prediction floored at 0 and `y` is the customer's label.
"""
