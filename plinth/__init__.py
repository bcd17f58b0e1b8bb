"""plinth: batch and streaming analytics jobs on Spark DataFrames.

The package covers five families of jobs:

* tag analytics over a music-artist catalogue (tag counts, top tags, the
  leading artist per tag or country, rankings, sketches);
* price-feed moments (parsing raw text lines, mergeable partial moments,
  stable mean and variance, a running streaming total);
* linear regression (column norms, Gram matrix, exact least squares on
  L2-scaled columns, full-batch gradient descent as an ML pipeline stage,
  SQL scoring functions, saved models);
* loading delimited text exports into typed catalog tables, with a
  quarantine for rejected lines and an idempotent rerun;
* multi-label text classification on TF-IDF or Word2Vec features with
  ROC AUC evaluation.

Sub-packages: ``functions`` (column expressions), ``operators``
(DataFrame to DataFrame building blocks), ``sources`` (readers and
writers), ``models`` (ML estimators), ``streaming`` (Structured Streaming
jobs) and ``plans`` (the runnable jobs, each a function of a session and a
folder of input tables).
"""

__version__ = "0.1.0"
