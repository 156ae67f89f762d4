"""Music-chart trends and audience sentiment on Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``    read and write the landed tables, topics and stores;
* ``functions``  column expressions (text cleaning, labels, word arrays);
* ``operators``  the relational building blocks (chart aggregates, post
  matching, lexicon scoring, evaluation, the classifier);
* ``plans``      named jobs that read a folder of tables and return a result;
* ``streaming``  Structured Streaming jobs over the posts topic.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
