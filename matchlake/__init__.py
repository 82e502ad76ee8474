"""matchlake: a Spark-native warehouse and analytics library for football tournament data.

Raw match, edition and ranking tables go through staging, a star schema of
dimensions and event facts, analytics views, data-quality checks, point-in-time
features and MLlib models.  Every step is a ``DataFrame -> DataFrame`` function,
so Catalyst plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
