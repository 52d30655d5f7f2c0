"""Linear and logistic models.

Spark aggregates the training rows into summary statistics whose size depends only on the number
of features. All candidates in a hyperparameter sweep are fitted from the same statistics.
"""
