"""sonara: catalogue analytics on Spark.

Cleans and deduplicates a catalogue of items described by numeric features,
profiles and standardises the features, clusters the catalogue (k-means and
Ward linkage), names the clusters, and answers "which items are most like this
one?" with exact nearest-neighbour search.  Everything is a DataFrame operator
that Spark partitions, shuffles and optimises; music tracks are the worked
example (see :mod:`sonara.plans.music`).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Arrow-batched functions that run in Python workers (k-means passes,
# kNN blocks) are shipped with each task by value, so executors need no copy
# of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
