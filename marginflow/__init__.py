"""marginflow: train and evaluate linear classifiers for many data feeds on Spark.

The library turns labelled feature vectors into reproducibly shuffled,
fixed-size batches, encodes and decodes them as JSON payload lines, fits
linear SVMs and logistic regressions per batch, per stream interval or over
a whole feed, and reports predictions, weighted metrics and confusion counts
as DataFrames.  All data work runs as Spark jobs; only small model
parameters ever reach the Spark driver.
"""

__version__ = "0.1.0"
