"""simrec: similarity joins and rating prediction as Spark DataFrame jobs.

The package answers three questions over a ratings log and word/probe
embeddings:

* which videos (or words) are similar: exact and banded min-hash Jaccard
  joins over rater sets, exact and hyperplane-hashing cosine joins over
  vectors, top-k neighbour lists;
* what a user would rate a video: user-based, item-based and
  factor-model (ALS) collaborative filtering;
* how good the answers are: RMSE, error histograms, precision and recall.

Layout:

``sources``    reading tables and landed text, writing sorted CSV and
               quarantine tables, versioned publishing
``functions``  column expressions (vector arithmetic, seeded hashing)
``operators``  DataFrame -> DataFrame building blocks
``plans``      the named jobs, each a function of ``(spark, folder)``
``streaming``  incremental versions of the ratings jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
