"""Sentiment analytics for short messages on Apache Spark.

The library cleans message text with native Spark expressions, learns Word2Vec
embeddings, trains and compares four binary classifiers, reports their quality
as DataFrames and scores live message streams with Structured Streaming.

Subpackages:

* ``functions`` -- column expressions: label parsing and the message cleaner.
* ``sources``   -- table readers and lossless CSV import and export.
* ``operators`` -- DataFrame-to-DataFrame jobs: preparation, profiles, token
  statistics, embeddings and evaluation metrics.
* ``ml``        -- the tokenizer stage, model fitting, saving and loading.
* ``streaming`` -- stream sources, idempotent sinks and live monitors.
* ``plans``     -- whole jobs that read a folder of tables and return results.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside Python tasks (Arrow-batched map and grouped map
# steps) are shipped by value, so executors need no installed copy of the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
