"""Feature preparation, learners, cross-validation and stacking on top of `pyspark.ml`."""
