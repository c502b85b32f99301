"""quarry: text mining, classification, recommendation, graph and log analytics on Spark.

Every operator takes DataFrames and returns DataFrames, so that Catalyst plans the
whole job and the work is spread over the cluster. Subpackages:

- ``sources``: readers and parsers for raw inputs, and writers for text outputs.
- ``functions``: column expressions shared by the operators (tokens, hashing, arrays).
- ``operators``: the analytics themselves (relational folds, TF-IDF, SVD, PageRank,
  install-log questions, tree models, implicit ALS, word count).
- ``plans``: jobs that bind operators to a folder of tables, plus command-line entry points.
- ``streaming``: Structured Streaming jobs over an inbox folder of arriving files.
"""

__version__ = "0.1.0"
