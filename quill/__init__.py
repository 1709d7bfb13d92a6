"""quill: review and credit-risk analytics as Spark jobs.

The package is organised by layer:

* ``quill.sources``   -- table schemas, checked readers and writers.
* ``quill.functions`` -- ``Column -> Column`` expressions (parsing, flattening, brackets).
* ``quill.operators`` -- reusable ``DataFrame -> DataFrame`` building blocks
  (distributed ranking, imputation, encoding, splits, metrics, feature scores).
* ``quill.plans``     -- the analytic jobs, each a function of ``(spark, root)``
  that reads the tables under ``root`` and returns a DataFrame.
* ``quill.streaming`` -- Structured Streaming versions of the review jobs.
"""

__version__ = "0.1.0"
