"""Feature preprocessing that is fitted on training data and applied unchanged to any dataset.

Estimators extend `pyspark.ml.Estimator` and fitted stages extend `pyspark.ml.Model`. Call `fit`
on training data only; `transform` never refits and preserves every row.
"""
